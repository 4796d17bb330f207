"""Point-of-sale event streaming on Spark: invoices, log topics, consumer groups, text lines."""
