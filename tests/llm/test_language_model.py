"""Text scores against plain counting, and the model against its baseline."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.llm import bloom, language_model
from marketlens.llm.language_model import text_scores
from marketlens.llm.words import split_words


def plain_tokens(text):
    return [*(text or "").encode().lower().split(), None]


def made_up_corpus():
    """Invented texts in which one word predicts the next; some rows are null, empty or repeated."""
    rng = random.Random(3)
    names = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(300):
        at, line = rng.randrange(200), []
        for _ in range(rng.randint(0, 60)):
            at = (at * 7 + rng.choice((1, 1, 1, 5))) % 200
            line.append(names[at].upper() if rng.random() < 0.1 else names[at])
        rows.append((i, " ".join(line), i % 5 != 0))
    return [*rows, (300, None, False), (301, "", True), (302, "never seen", False), (302, "never seen", False)]


def test_baseline_is_exact_and_the_model_beats_it(spark):
    rows = made_up_corpus()
    df = spark.createDataFrame(rows, "doc_id long, text string, training boolean")
    counts = Counter(w for _, t, learn in rows if learn for w in plain_tokens(t))
    total, kinds = sum(counts.values()), len(counts)
    got = sorted(text_scores(df, head_words=20, word_mb=1, pair_mb=1).collect(), key=lambda r: r.doc_id)
    assert len(got) == len(rows)
    for r, (doc_id, text, learn) in zip(got, rows):
        line = plain_tokens(text)
        assert (r.doc_id, r.training, r.n_tokens, r.train_tokens) == (doc_id, learn, len(line), total)
        assert r.n_known == sum(w in counts for w in line)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in line), rel_tol=1e-9)
        assert r.score <= 0
    held = [r for r in got if not r.training]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)


def test_scores_do_not_depend_on_the_room_in_the_filters(spark):
    """Invented words, far more pairs than the small filter holds."""
    rng = random.Random(5)
    rows = [(i, " ".join(f"w{int(rng.paretovariate(0.3)) % 400_000}" for _ in range(3000)), i % 10 != 0) for i in range(500)]
    df = spark.createDataFrame(rows * 2, "doc_id long, text string, training boolean").repartition(8)
    small, large = ({r.doc_id: r.score for r in text_scores(df, word_mb=mb, pair_mb=mb).collect()} for mb in (1, 16))
    assert all(math.isclose(small[i], large[i], rel_tol=2e-3) for i in large)


def test_score_is_never_above_a_plain_model(spark):
    """The plain model's probabilities after a word add up to 1, so those of the filters add up to at most 1."""
    rows = made_up_corpus()
    lines = [plain_tokens(t) for _, t, learn in rows if learn]
    counts = Counter(w for line in lines for w in line)
    both = Counter(p for line in lines for p in zip([None, *line], line))
    total, unseen = sum(counts.values()), (sum(n == 1 for n in counts.values()) + 1) / (sum(counts.values()) + 1)
    alone = {w: (1 - unseen) * n / total for w, n in counts.items()}
    after = lambda h, w: (both[h, w] + 100 * alone.get(w, unseen)) / (counts[h] + 100)
    assert all(math.isclose(sum(after(h, w) for w in [*counts, "unseen"]), 1) for h in (None, "w1", "w7"))
    for head in (10, 1000):
        for r in text_scores(spark.createDataFrame(rows, "doc_id long, text string, training boolean"), head_words=head, word_mb=1, pair_mb=1).collect():
            line = plain_tokens(dict((i, t) for i, t, _ in rows)[r.doc_id])
            plain = sum(math.log10(after(h, w)) for h, w in zip([None, *line], line))
            # A pair's count loses less than half to rounding; one absent pair in 256 looks present.
            assert plain - 0.45 * len(line) <= r.score <= plain + 0.1 + 0.02 * len(line)


def test_a_spread_filter_gives_the_scores_of_a_broadcast_one(spark, monkeypatch):
    """Invented texts in several blocks, some of them null, repeated or held out."""
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 20_000)
    df = spark.createDataFrame(made_up_corpus(), "doc_id long, text string, training boolean").repartition(5)
    broadcast, spread = (sorted(text_scores(df, head_words=50, pair_mb=mb).collect(), key=lambda r: r.doc_id) for mb in (1, 0))
    for a, b in zip(broadcast, spread, strict=True):
        assert a[:5] == b[:5] and math.isclose(a.base_score, b.base_score, rel_tol=1e-9)
        assert math.isclose(a.score, b.score, rel_tol=1e-9)


def test_one_pass_serves_any_number_of_filters(spark):
    """Invented words whose pairs need several filters of 1 MB: the plan has no further join for each."""
    rng = random.Random(8)
    rows = [(i, " ".join(f"w{rng.randrange(400_000)}" for _ in range(3000)), True) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string, training boolean").repartition(8)
    plan = text_scores(df, word_mb=1, pair_mb=1)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 2


def test_words_beyond_the_broadcast_ones_keep_their_exact_counts(spark):
    """Invented words, each several times: the score is the same however few counts are broadcast."""
    rng = random.Random(9)
    rows = [(i, " ".join(f"w{rng.randrange(60_000)}" for _ in range(1000)), i % 10 != 0) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, training boolean").repartition(8)
    few, many = ({r.doc_id: r.score for r in text_scores(df, head_words=n).collect()} for n in (10, 1 << 17))
    assert all(math.isclose(few[i], many[i], rel_tol=1e-9) for i in many)


def test_no_training_rows_and_no_rows(spark):
    df = spark.createDataFrame([(1, "a b", False)], "doc_id long, text string, training boolean")
    row = text_scores(df, word_mb=1, pair_mb=1).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
    assert text_scores(df.limit(0), word_mb=1, pair_mb=1).count() == 0


def test_filter_returns_levels_and_drops_the_rarest_when_full(spark):
    keys = np.unique(split_words([" ".join(f"k{i}" for i in range(60_000)).encode()]).hashes)
    counts = np.arange(len(keys)) % 9 + 1
    frame = lambda: spark.createDataFrame([(r["segment"], r["keys"], r["counts"]) for r in bloom.pack(keys, counts, 256).to_pylist()], bloom.PACKED)
    found = bloom.build_filter(frame(), 1)
    assert (found.levels(keys) >= bloom.count_level(counts)).mean() > 0.99 or found.left_out
    absent = np.setdiff1d(keys + np.uint64(1), keys)
    assert (found.levels(absent) > 0).mean() < 0.02
    assert bloom.build_filter(frame(), 4).left_out == 0


def test_packed_keys_take_little_room():
    """A made-up million of keys, whose packed form keeps each and compresses to little over six bytes a key."""
    keys = np.unique(np.random.default_rng(4).integers(0, 2**64, 1_000_000, dtype=np.uint64))
    packed = bloom.pack(keys, np.ones(len(keys)), 256)["keys"].to_pylist()
    assert np.array_equal(np.concatenate([bloom.stepped_keys(row) for row in packed]), keys)
    assert sum(len(pa.compress(row, "lz4_raw")) for row in packed) < 6.5 * len(keys)


def test_several_filters_hold_every_key(spark):
    keys = np.unique(split_words([" ".join(f"k{i}" for i in range(900_000)).encode()]).hashes)
    counts = np.arange(len(keys)) % 9 + 1
    frame = spark.createDataFrame([(r["segment"], r["keys"], r["counts"]) for r in bloom.pack(keys, counts, 256).to_pylist()], bloom.PACKED)
    parts = list(bloom.build_filters(frame, 1, 256))
    found = np.stack([p.levels(keys) for p in parts])
    assert len(parts) > 1 and (found.max(axis=0) >= bloom.count_level(counts)).all() and ((found > 0).sum(axis=0) == 1).all()
    assert (np.stack([p.levels(keys + np.uint64(1)) for p in parts]) > 0).any(axis=0).mean() < 0.02


@settings(max_examples=80, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab \n\té\x1f "), max_size=12), max_size=6))
def test_words_split_like_bytes(texts):
    found = split_words([t.encode() for t in texts])
    words = [found.text[a:b] for a, b in zip(found.starts, found.ends)]
    assert [words[a:b] for a, b in zip(found.first, found.first[1:])] == [t.encode().lower().split() for t in texts]
    assert len(set(found.hashes.tolist())) == len(set(words))
