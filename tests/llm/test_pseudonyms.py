"""Pseudonyms keep formats, link equal values and leave other text alone.  All personal data here is made up."""

import re
import time
from datetime import date

import pytest
from pyspark.sql import functions as F

from hisab.llm.pseudonyms import pseudonymise

FORMATS = {
    "4111 1111 1111 1111": r"4\d{3} \d{4} \d{4} \d{4}", "4222222222222": r"4\d{12}",
    "+1 (652) 555-4544": r"\+1 \(6\d\d\) 5\d\d-\d{4}", "652-555-4544": r"6\d\d-5\d\d-\d{4}",
    "123-45-6789": r"\d{3}-\d\d-\d{4}", "10.0.255.1": r"\d+\.\d+\.\d+\.\d+", "2024-02-29": r"\d{4}-\d\d-\d\d",
    "31.12.1999": r"\d\d\.\d\d\.\d{4}", "01/05/2024": r"\d\d/\d\d/\d{4}", "jo.81@mail7.example.com": r"\w+@\w+\.example",
    "0c497b5014f705c0be648d68b816f88c209136eb": r"[0-9a-f]{40}",
    "05/31/1980": r"(0\d|1[0-2])/(1[3-9]|[23]\d)/\d{4}", "2024-05-31T10:00": r"\d{4}-\d\d-\d\dT10:00", "6525554544": r"6\d\d5\d{6}",
    "1.5.2024": r"\d\d?\.\d\d?\.\d{4}", "2024/05/31": r"\d{4}/\d\d/\d\d", "päul@exämple.de": r"\w+@\w+\.example",
    "AKIA" + "Q7" * 8: r"AKIA[0-9A-F]{16}", "ghp_" + "aB3" * 12: r"ghp_[0-9a-f]{36}",
    "DE89 3704 0044 0532 0130 00": r"DE\d\d \d{4} \d{4} \d{4} \d{4} \d\d", "GB82WEST12345698765432": r"GB\d\dWEST\d{14}",
    "+44 20 7946 0958": r"\+44 \d\d \d{4} \d{4}", "+353 1 496 0000": r"\+353 \d \d{3} \d{4}",
}
KEPT = ["DE89 3704 0044 0532 0130 01", "version 1.2.3.4", "4111111111111112", "9890149938096989", "10.0.256.1", "2024-02-30", "666-45-6789", "version 2.0.", "a@b", "x4111111111111111",
        "plain text, 12 words"]


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


@pytest.fixture(scope="module")
def replaced(make_documents):
    rows = [(i, f"see {v}, then {v}") for i, v in enumerate([*FORMATS, *KEPT])]
    return {r.doc_id: r for r in pseudonymise(make_documents([*rows, (90, None), (91, "")]), "key").collect()}


def test_formats_stay_and_equal_values_stay_linked(replaced):
    for i, (value, shape) in enumerate(FORMATS.items()):
        one, other = re.fullmatch(r"see (.*), then (.*)", replaced[i].text).groups()
        assert one == other != value and re.fullmatch(shape, one), (value, one)
        assert replaced[i].n_replaced == 2
        if value[0] == "4":
            assert luhn(re.sub(r"\D", "", one))
        if value[:2] in ("DE", "GB"):
            compact = one.replace(" ", "")
            assert int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1
        if re.fullmatch(r"\d{4}-\d\d-\d\d", value):
            date.fromisoformat(one)


def test_other_text_stays(replaced):
    for i, value in enumerate(KEPT, len(FORMATS)):
        assert replaced[i].text == f"see {value}, then {value}" and replaced[i].n_replaced == 0
    assert replaced[90].text is None and replaced[91].text == "" and replaced[90].n_replaced == 0


def test_cards_next_to_other_numbers(make_documents):
    card = "4111 1111 1111 1111"
    texts = [card, f"{card} 12/27", f"{card} 123", "3 4111111111111111", f"2024 {card}", f"12345 {card} 99", f"{card} {card}",
             f"{card} 652-555-4544", f"{card} 2024-05-31", f"{card} 10.0.0.1", f"{card} 81@example.com"]
    found = [r.text for r in pseudonymise(make_documents([*enumerate(texts)]).coalesce(1), "key").orderBy("doc_id").collect()]
    new = found[0]
    assert found[1:3] == [f"{new} 12/27", f"{new} 123"] and found[3] == "3 " + new.replace(" ", "")
    assert found[4:7] == [f"2024 {new}", f"12345 {new} 99", f"{new} {new}"]
    assert all(f.startswith(new) and f[20:] != t[20:] for f, t in zip(found[7:], texts[7:], strict=True))


def test_no_two_values_share_a_pseudonym(make_documents):
    numbers = [f"123-45-{n:04d}" for n in range(1, 3000)]
    text = pseudonymise(make_documents([(1, " ".join(numbers))]), "key").first().text
    assert len(set(text.split())) == len(numbers)


def test_key_and_empty_table(make_documents):
    rows = make_documents([(1, "10.0.0.1"), (1, "10.0.0.1")])
    one, other = (pseudonymise(rows, k).collect() for k in ("a", "b"))
    assert one[0].text == one[1].text != other[0].text
    assert pseudonymise(make_documents([]), "a").count() == 0


def test_very_long_matches(make_documents):
    """Thousands of labels after one @, and a table of numbers with a card in its middle."""
    numbers = " ".join(str(10_001 + i) for i in range(50_000))
    rows = [(1, "x@" + "a." * 20_000 + "a"), (2, f"{numbers} x 4111 1111 1111 1111 x {numbers}")]
    start = time.perf_counter()
    mail, table = (r.text for r in pseudonymise(make_documents(rows), "key").orderBy("doc_id").collect())
    assert re.fullmatch(r"\w+@\w+\.example", mail) and len(table) == len(rows[1][1]) and "4111 1111 1111 1111" not in table
    assert time.perf_counter() - start < 60


def test_columns_of_any_name_stay(make_documents):
    rows = make_documents([(1, "10.0.0.1")]).withColumns({"_found": F.lit("a"), "_new": F.lit("b"), "n_replaced": F.lit("c")})
    found = pseudonymise(rows, "key").first()
    assert (found["_found"], found["_new"], found.n_replaced) == ("a", "b", 1)
