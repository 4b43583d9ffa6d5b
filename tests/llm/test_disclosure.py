"""Personal data spans against plain patterns, and terms that give entities away. All data here is made up."""

from __future__ import annotations

import re
import time

from hypothesis import example, given, settings
from hypothesis import strategies as st

from marketlens.llm.disclosure import find_personal_data, luhn, masked, personal_data


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    find = lambda kind, pattern, ok: [(kind, *m.span()) for m in re.finditer(pattern, text) if ok(m)]
    return (find("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True)
            + find("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m[0].split("."))) <= 255)
            + find("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m)))
            + find("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15))


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("a.@-1 2+9(é%"), max_size=40))
@example("@b.c@d.e x@y.z@q.r 1.2.3.4.5 4111 1111 1111 1111 +1 (555) 010-9999 0001.2.3.4")
def test_spans_equal_the_plain_patterns(text):
    assert personal_data(text) == plain_spans(text)


def test_very_long_runs_of_zeros_are_numbers_too():
    text = "0" * 5000 + "9.2.3.4 " + "0" * 5000 + "999.2.3.4"
    assert [s for s in personal_data(text) if s[0] == "ip"] == [("ip", 0, 5007)]


def test_a_million_digits_are_read_in_seconds():
    start = time.monotonic()
    assert personal_data("1" * 1_000_000 + ".2" + " 9.8.7.6") == [("ip", 1_000_003, 1_000_010)]
    assert time.monotonic() - start < 10


def test_rare_words_of_a_copied_text_are_no_terms(spark):
    """Made-up texts: one with an address and a rare word, copied five times."""
    rows = [(i, "Quixby zed@mail.example") for i in range(5)] + [(i, f"note {i} on the weather") for i in range(5, 100)]
    for most_broadcast in (0, 1000):
        got = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), most_broadcast=most_broadcast).filter("doc_id < 5").collect()
        assert [r.clean_text for r in got] == ["Quixby [EMAIL]"] * 5


def test_luhn():
    assert luhn("4111111111111111") and not luhn("4111111111111112")


def test_terms_that_only_occur_with_an_entity_are_found(spark):
    rows = [(i, f"the note {i} says Zorblat writes from zed@mail.example about the weather") for i in range(6)]
    rows += [(i, f"the weather says nothing about notes and writes from home {i}") for i in range(6, 200)]
    rows += [(200, None), (201, ""), (3, rows[3][1])]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, term string")
    got = {r.doc_id: r for r in find_personal_data(df).collect()}
    terms = {got[i].text[s.start : s.end] for i in range(6) for s in got[i].spans if s.kind == "term"}
    assert terms == {"Zorblat", "note"}  # no other text holds the word "note" either
    assert got[2].clean_text == "the [TERM] 2 says [TERM] writes from [EMAIL] about the weather"
    assert got[50].clean_text == got[50].text and got[200].clean_text is None
    assert find_personal_data(df).count() == len(rows)
    assert find_personal_data(df.limit(0)).count() == 0


def test_names_in_any_script_are_found(spark):
    """Made-up names: one starts with a non-ASCII capital, one stands in curly quotes."""
    rows = [(i, f"note {i}: Зорблат “Quixby” zed@mail.example") for i in range(6)] + [(i, f"note {i} on the weather") for i in range(6, 200)]
    got = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).filter("doc_id = 2").first()
    assert got.clean_text == "note 2: [TERM] “[TERM]” [EMAIL]"


def test_a_revealing_term_is_removed_wherever_it_stands(spark):
    """A made-up name in the heading, beside the address and in the signature."""
    rows = [(i, f"ZORBLAT on note {i}. It says that Zorblat zed@mail.example is away, and so on and on. Yours, Zorblat") for i in range(6)]
    rows += [(i, f"It says on note {i} that so and so is away, and on and on. Yours") for i in range(6, 200)]
    got = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).filter("doc_id = 2").first()
    assert got.clean_text == "[TERM] on note 2. It says that [TERM] [EMAIL] is away, and so on and on. Yours, [TERM]"


def test_a_name_far_from_the_entity_is_found(spark):
    """A made-up name and number, more than a few words apart."""
    rows = [(i, f"Zorblat can on day {i} be reached by phone at +1 555 010 9999") for i in range(6)]
    rows += [(i, f"on day {i} nobody can be reached by phone at home") for i in range(6, 200)]
    got = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).filter("doc_id = 2").first()
    assert got.clean_text == "[TERM] can on day 2 be reached by phone at [PHONE]"


def test_overlapping_spans_are_masked_once():
    assert masked("ab 12 cd", [("card", 3, 5), ("phone", 2, 6)]) == "ab[PHONE]cd"
