"""DataFrame -> DataFrame operators; no I/O, no collection to the driver."""
