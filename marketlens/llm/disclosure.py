"""Personal data in texts, and the terms nearby that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by their form.
Masking them is not enough if a term, such as a name, only ever occurs with one of them.
How much a term reveals about an entity is their pointwise mutual information
over the texts of the corpus, as a share of the entity's own information content: 1
means that whoever sees the term knows the entity. Terms in an entity's texts that reach the
threshold are removed wherever they stand in its texts.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.bloom import PACKED, build_filter, pack
from marketlens.llm.words import texts_of
from marketlens.session import shared_dir

KINDS = ("email", "ip", "card", "phone", "term")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[^0-9]+")
TERM = re.compile(r"[^\W\d_]+")
SEGMENTS = 64

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right. Going back from each ``@`` keeps long runs of letters cheap."""
    free = 0
    for found in DOMAIN.finditer(text) if "@" in text else ():
        start = found.start()
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < found.start():
            free = found.end()
            yield start, free


def personal_data(text: str) -> list[Span]:
    """Spans ``(kind, start, end)`` of code points, by kind and then in order; kinds may overlap."""
    spans: list[Span] = [("email", a, b) for a, b in emails(text)]
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = DIGITS.sub("", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(DIGITS.sub("", m[0])) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def terms_of(text: str, spans: list[Span]) -> Iterator[tuple[str, int, int]]:
    """``(term, start, end)`` for every word outside the spans."""
    taken, i, last = sorted((a, b) for _, a, b in spans), 0, 0
    for m in TERM.finditer(text):
        while i < len(taken) and taken[i][0] < m.end():
            last = max(last, taken[i][1])
            i += 1
        if last <= m.start():
            yield m[0].lower(), *m.span()


def _mentions(texts: DataFrame) -> DataFrame:
    """``(row, entity)``: the distinct personal data of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, text in zip(batch.column("row").to_pylist(), texts_of(batch.column("text"))):
                line = text.decode()
                found += [(row, entity) for entity in {line[a:b].lower() for _, a, b in personal_data(line)}]
            rows, entities = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(entities, pa.string())], ["row", "entity"])

    return texts.mapInArrow(run, "row long, entity string")


def _broadcast_filter(keys: DataFrame, hashes: Callable[[pa.Array], np.ndarray], filter_mb: int) -> Broadcast:
    """A filter of fixed size that knows all hashes of the only column of ``keys``, and few others."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.unique(hashes(batch.column(0)))
            yield pack(found, np.ones(len(found)), SEGMENTS)

    return keys.sparkSession.sparkContext.broadcast(
        build_filter(keys.mapInArrow(packed, PACKED), filter_mb, SEGMENTS, level=lambda counts: np.minimum(counts, 1), keep_all=True))


def _terms_in(texts: DataFrame, rows: DataFrame, filter_mb: int) -> DataFrame:
    """``(row, term)``: the distinct terms of the texts whose key is in ``rows``, and of a few others."""
    row_hashes = lambda column: column.to_numpy().view(np.uint64)
    known = _broadcast_filter(rows, row_hashes, filter_mb)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = batch.filter(pa.array(known.value.levels(row_hashes(batch.column("row"))) > 0))
            for row, text in zip(kept.column("row").to_pylist(), kept.column("text").to_pylist()):
                terms = list({term for term, _, _ in terms_of(text, personal_data(text))})
                yield pa.RecordBatch.from_arrays([pa.array([row] * len(terms), pa.int64()), pa.array(terms, pa.string())], ["row", "term"])

    return texts.mapInArrow(run, "row long, term string").distinct()


def texts_with_terms(texts: DataFrame, most_terms: int = 500_000) -> DataFrame:
    """``(term, n)``: in how many of ``texts(text, copies)`` each term stands; each of a text's ``copies`` counts as much less.

    Every task adds up its own texts first, until it holds ``most_terms``.
    """
    def batch_of(counts: dict[str, float]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.float64())], ["term", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: defaultdict[str, float] = defaultdict(float)
        for batch in batches:
            for text, copies in zip(texts_of(batch.column("text")), batch.column("copies").to_pylist()):
                for term in {t.lower() for t in set(TERM.findall(text.decode()))}:
                    counts[term] += 1 / copies
                if len(counts) >= most_terms:
                    yield batch_of(counts)
                    counts.clear()
        yield batch_of(counts)

    return texts.mapInArrow(run, "term string, n double").groupBy("term").agg(F.round(F.sum("n"), 3).alias("n"))


def revealing_terms(documents: DataFrame, least_texts: int = 3, threshold: float = 0.95, filter_mb: int = 4, most_broadcast: int = 1_000_000) -> DataFrame:
    """``(row, terms)``: the revealing terms of the entities in each text, whose key ``row`` is ``xxhash64(text)``.

    A term has to occur with the same entity in ``least_texts`` different texts at least, so that
    a word which is rare by chance, or copied with its text, does not count as revealing.
    The keys of copied texts are broadcast up to ``most_broadcast`` of them (16 MB), else joined.
    """
    shared_dir(documents.sparkSession)
    texts = documents.filter("text is not null").select(F.xxhash64("text").alias("row"), "text")
    different = texts.groupBy("row").agg(F.count("*").alias("copies")).checkpoint()
    copied = different.filter("copies > 1")
    total, repeated = different.agg(F.count("*"), F.count_if(F.col("copies") > 1)).first()
    mentions = _mentions(texts).distinct().checkpoint()
    entities = mentions.groupBy("entity").agg(F.count("*").alias("n_entity")).filter(F.col("n_entity") >= least_texts)
    mentions = mentions.join(entities, "entity").checkpoint()
    terms = _terms_in(texts, mentions.select("row").distinct(), filter_mb)
    weighted = texts.join(F.broadcast(copied) if repeated <= most_broadcast else copied, "row", "left").select("text", F.coalesce("copies", F.lit(1)).alias("copies"))
    counts = texts_with_terms(weighted).filter(F.col("n") >= least_texts)
    shared = lambda n_both: F.log(n_both * F.lit(float(total + 1)) / (F.col("n_entity") * F.col("n")))
    content = F.log(F.lit(float(total + 1)) / F.col("n_entity"))
    # A term that is too frequent even if all texts of the entity hold it is no candidate. The
    # text's most frequent entity rules most of them out before entities and terms are paired.
    possible = shared(F.col("n_entity")) >= threshold * content
    found = mentions.groupBy("row").agg(F.max("n_entity").alias("n_entity"), F.collect_list(F.struct("entity", "n_entity")).alias("entities"))
    both = (terms.join(counts, "term").join(found, "row").filter(possible)
            .select("row", "term", "n", F.explode("entities").alias("e")).select("row", "term", "n", "e.*").filter(possible).checkpoint())
    revealing = (both.groupBy("entity", "term", "n_entity", "n").agg(F.count("*").alias("n_both"))
                 .filter((F.col("n_both") >= least_texts) & (shared(F.col("n_both")) >= threshold * content)).select("entity", "term"))
    return both.join(revealing, ["entity", "term"]).groupBy("row").agg(F.collect_set("term").alias("terms"))


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def find_personal_data(documents: DataFrame, **how: float) -> DataFrame:
    """``(doc_id, text, spans, clean_text)`` for every row of ``documents(doc_id, text)``.

    ``spans`` holds ``(kind, start, end)`` in code points, by kind and then in order;
    the kind ``term`` comes from ``revealing_terms``, which takes the keywords.
    In ``clean_text`` each span is replaced by its kind in brackets, overlapping spans by the first.
    Null texts have no spans and stay null; repeated rows stay; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, clean = [], []
            for text, terms in zip(batch.column("text").to_pylist(), batch.column("terms").to_pylist()):
                spans = personal_data(text or "")
                if terms:
                    revealing = set(terms)
                    spans += [("term", a, b) for term, a, b in terms_of(text, spans) if term in revealing]
                found.append(spans)
                clean.append(masked(text, spans) if spans else text)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text"), pa.array(found, SPANS), pa.array(clean, pa.string())],
                                             ["doc_id", "text", "spans", "clean_text"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    keyed = documents.select("doc_id", "text", F.xxhash64("text").alias("row"))
    return keyed.join(revealing_terms(documents, **how), "row", "left").mapInArrow(
        run, f"doc_id {kind}, text string, spans array<struct<kind:string,start:int,end:int>>, clean_text string")


def masked(text: str, spans: list[Span]) -> str:
    parts, end = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= end:
            parts += [text[end:a], f"[{kind.upper()}]"]
        end = max(end, b)
    return "".join([*parts, text[end:]])
