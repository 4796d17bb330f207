"""Find personal data, and the words around it that would give it away.

Email and network addresses, card and phone numbers are found by their form.
Each distinct one is an entity to protect.  A word discloses an entity as far as
the two occur together: their pointwise mutual information, taken over all words
of the corpus, as a share of the information in the entity itself.  A word that
hardly ever stands anywhere else, such as its owner's name, discloses nearly all.
Such words are removed wherever they stand; weaker hints are generalised to their
first character.

Words near an entity count only if at least three different passages bear them
out, so copies of one passage disclose nothing.  Candidates are looked up in the
texts through a bit map of fixed size, then joined exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.llm.hashing import BASE, in_groups, mix, token_hashes
from tillstream.llm.tables import saved
from tillstream.session import read_table

BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "generalised", "removed"]

# Words on each side of an entity that count as near it.
NEAR_WORDS = 10
LEAST_PASSAGES = 3
# Shares of an entity's information from which a word is generalised, and removed.
GENERALISE_FROM = 0.94
REMOVE_FROM = 0.97
# Nats that a word must tell about an entity; what all texts mention is no secret.
LEAST_INFORMATION = 2.5
FILTER_BITS = 1 << 23

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# The tokens that `token_hashes` tells apart: words, and runs of punctuation.
TOKEN = re.compile("[0-9A-Za-z\x80-\U0010ffff]+|[^0-9A-Za-z\x80-\U0010ffff\t-\r ]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    for chain in DOTTED.finditer(text):
        parts, start = chain.group().split("."), chain.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i : i + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p) <= 3 and int(p or "0") <= 255 for p in (part.lstrip("0") for part in four)):
                yield start, end
            start = end + 1


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is right for a card number."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + doubled) % 10 == 0


def _numbers(text: str, pattern: re.Pattern, least: int, most: int) -> Iterator[tuple[int, int, str]]:
    for found in pattern.finditer(text):
        digits = re.sub("[^0-9]", "", found.group())
        if least <= len(digits) <= most:
            yield found.start(), found.end(), digits


def personal_data(text: str) -> list[tuple[int, int, int]]:
    """``start``, kind (a place in ``KINDS``) and ``end`` of each match, in that order; places count code points.

    Kinds are searched apart, from left to right, and may overlap each other.
    A match with too many digits, or with wrong ones, is passed over whole.
    """
    spans = [(a, 0, b) for a, b in _emails(text)]
    spans += [(a, 1, b) for a, b in _addresses(text)]
    spans += [(a, 2, b) for a, b, digits in _numbers(text, CARD, 12, 19) if passes_luhn(digits)]
    spans += [(a, 3, b) for a, b, _ in _numbers(text, PHONE, 9, 15)]
    return sorted(spans)


def _entity(text: str, kind: int) -> int:
    """A hash of what is mentioned, however its letters or digits are set."""
    value = text.lower() if KINDS[kind] in ("email", "ip") else re.sub("[^0-9]", "", text)
    return int.from_bytes(hashlib.blake2b(f"{kind}:{value}".encode(), digest_size=8).digest(), "little", signed=True)


def _mentions(text: str, spans: list[tuple[int, int, int]]) -> list[dict]:
    """For each entity in a text: the words near it, and a mark of the passage they form.

    The mark is the least hash of two neighbouring words, which copies of a
    passage share even if some of their words differ.
    """
    hashes, _ = token_hashes([text], fold_case=True, marks_apart=True)
    places = np.array([m.span() for m in TOKEN.finditer(text)])
    inside = np.zeros(len(text) + 1, np.int64)
    for start, _, end in spans:
        inside[start] += 1
        inside[end] -= 1
    inside = np.cumsum(inside) > 0
    words = np.array([text[a].isalnum() or text[a] >= "\x80" for a in places[:, 0]]) & ~inside[places[:, 0]] & ~inside[places[:, 1] - 1]
    starts, hashes = places[words, 0], hashes[words]
    near: dict[int, set[int]] = {}
    for start, kind, end in spans:
        at = int(np.searchsorted(starts, start))
        near.setdefault(_entity(text[start:end], kind), set()).update(range(max(0, at - NEAR_WORDS), min(len(starts), at + NEAR_WORDS)))
    found = []
    for entity, at in near.items():
        terms = hashes[sorted(at)]
        pairs = mix(terms[:-1] * BASE + terms[1:])
        found.append({"entity": entity, "passage": int(pairs.min().astype(np.int64)) if len(pairs) else 0, "terms": terms.astype(np.int64)})
    return found


FOUND_SCHEMA = (
    "doc_id long, text_key long, spans array<struct<start:long,kind:int,end:long>>, "
    "mentions array<struct<entity:long,passage:long,terms:array<long>>>"
)
SPANS_ARROW = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))
MENTIONS_ARROW = pa.list_(pa.struct([("entity", pa.int64()), ("passage", pa.int64()), ("terms", pa.list_(pa.int64()))]))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t or "" for t in batch.column(2).to_pylist()]
        spans = [personal_data(t) for t in texts]
        mentions = [_mentions(t, s) if s else [] for t, s in zip(texts, spans)]
        rows = [[dict(zip(("start", "kind", "end"), s)) for s in own] for own in spans]
        columns = [batch.column(0), batch.column(1), pa.array(rows, SPANS_ARROW), pa.array(mentions, MENTIONS_ARROW)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "spans", "mentions"])


def term_filter(terms: DataFrame) -> np.ndarray:
    """A bit map, one megabyte whatever its number, of the hashes in column ``term``."""
    place = F.pmod("term", F.lit(FILTER_BITS)) + 1
    parts = terms.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in parts.collect():
        own = np.frombuffer(row.bits, np.uint8)
        bits[(row.part - 1) * len(own) : row.part * len(own)] = own
    return bits


def _passing(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places of the hashes that the bit map may hold."""
    place = hashes & np.uint64(FILTER_BITS - 1)
    return np.flatnonzero(bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1)


def _counter(bits: np.ndarray) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for group in in_groups(texts):
                hashes, _ = token_hashes(texts[group], fold_case=True, marks_apart=True)
                total += len(hashes)
                terms, n = np.unique(hashes[_passing(bits, hashes)].astype(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(n.astype(np.int64))], ["term", "n"])
        yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), pa.array([total], pa.int64())], ["term", "n"])

    return count


def _locator(bits: np.ndarray) -> Callable:
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch.select([0, 1]).to_pylist(), batch.column(2).to_pylist()
            for group in in_groups(texts):
                hashes, counts = token_hashes(texts[group], fold_case=True, marks_apart=True)
                at = _passing(bits, hashes)
                ends = np.cumsum(counts)
                owners = np.searchsorted(ends, at, "right")
                for i in np.unique(owners).tolist():
                    own = at[owners == i]
                    places = np.array([m.span() for m in TOKEN.finditer(texts[group][i])])[own - (ends[i] - counts[i])]
                    key = keys[group.start + i]
                    columns = [
                        pa.array([key["doc_id"]] * len(own), pa.int64()),
                        pa.array([key["text_key"]] * len(own), pa.int64()),
                        pa.array(hashes[own].astype(np.int64)),
                        pa.array(places[:, 0]),
                        pa.array(places[:, 1]),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "term", "start", "end"])

    return locate


def disclosing_terms(found: DataFrame, texts: DataFrame) -> DataFrame:
    """``term`` hashes with the kind of what is done to them, from the mentions in ``found`` and all ``texts``."""
    mentions = found.select(F.explode("mentions").alias("m")).groupBy("m.entity", "m.passage", "m.terms").agg(F.count("*").alias("n"))
    mentions = saved(mentions, "mentions")
    pairs = mentions.select("entity", "passage", F.explode("terms").alias("term"), "n")
    pairs = pairs.groupBy("entity", "term", "passage").agg(F.sum("n").alias("n")).groupBy("entity", "term")
    pairs = saved(pairs.agg(F.sum("n").alias("together"), F.count("*").alias("passages")).where(F.col("passages") >= LEAST_PASSAGES), "term-pairs")
    counts = texts.select("text").mapInArrow(_counter(term_filter(pairs)), "term long, n long")
    counts = saved(counts.groupBy("term").agg(F.sum("n").alias("n")), "term-counts")
    total = counts.where("term IS NULL").first()
    around = mentions.groupBy("entity").agg(F.sum(F.col("n") * F.size("terms")).alias("around"))
    secret = F.log(F.lit(float(total.n if total else 0)) / F.col("around"))
    told = secret + F.log(F.col("together") / F.col("n"))
    share = pairs.join(counts, "term").join(around, "entity").where(told >= LEAST_INFORMATION).groupBy("term").agg(F.max(told / secret).alias("share"))
    kind = F.when(F.col("share") >= REMOVE_FROM, KINDS.index("removed")).otherwise(KINDS.index("generalised"))
    return saved(share.where(F.col("share") >= GENERALISE_FROM).select("term", kind.alias("kind")), "disclosing-terms")


def disclosures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text) and the ``spans`` to hide in each of ``docs`` (``doc_id``, ``text``).

    A span has a ``start``, a ``kind`` (a place in ``KINDS``) and an ``end``;
    places count code points, and spans are in that order.  One row comes back
    for each row; rows repeated in full have the same spans.  Null and empty
    texts have none.  Ids may be null, other columns are ignored, and no
    documents give no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    found = saved(texts.mapInArrow(_find, FOUND_SCHEMA), "personal-data")
    terms = disclosing_terms(found, texts)
    located = texts.mapInArrow(_locator(term_filter(terms)), "doc_id long, text_key long, term long, start long, end long")
    more = located.join(terms, "term").groupBy(F.col("doc_id").alias("of"), F.col("text_key").alias("of_text"))
    more = more.agg(F.collect_set(F.struct("start", "kind", "end")).alias("more"))
    spans = F.array_sort(F.concat("spans", F.coalesce("more", F.array().cast("array<struct<start:long,kind:int,end:long>>"))))
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_key") == F.col("of_text"))
    return found.join(more, same, "left").select("doc_id", "text_key", spans.alias("spans"))


def hide_spans(text: str, spans: list[dict]) -> str:
    """``text`` with each span replaced by its kind, or by its first character if it is generalised."""
    parts, upto = [], 0
    for span in spans:
        if span["start"] >= upto:
            first = text[span["start"]]
            parts += text[upto : span["start"]], f"{first}." if KINDS[span["kind"]] == "generalised" else f"[{KINDS[span['kind']]}]"
        upto = max(upto, span["end"])
    return "".join([*parts, text[upto:]])


@F.pandas_udf(T.StringType())
def _hidden(texts: pd.Series, spans: pd.Series) -> pd.Series:
    return pd.Series([t if s is None else hide_spans(t, s) for t, s in zip(texts, spans)], dtype=object)


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data, and the words that disclose it, hidden in ``text``; see :func:`disclosures`."""
    hide = disclosures(docs).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_key"])
    hide = hide.select(F.struct("doc_id", "text_key", "spans").alias("hide"))
    same = docs["doc_id"].cast("long").eqNullSafe(F.col("hide.doc_id")) & (F.xxhash64(docs["text"]) == F.col("hide.text_key"))
    text = _hidden(docs["text"], F.col("hide.spans"))
    return docs.join(hide, same, "left").select(*(text.alias(c) if c == "text" else docs[c] for c in docs.columns))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: matches of each kind, a digest of these, and all spans to hide."""
    found = disclosures(read_table(spark, folder, "documents"))
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(BASE_KINDS)]
    base = F.filter("spans", lambda s: s["kind"] < len(BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
