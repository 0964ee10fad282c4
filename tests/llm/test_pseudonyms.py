import re

import pytest
from hypothesis import given, strategies as st

from barflow.llm.pseudonyms import check_digit, permute, pseudonym, pseudonymise_documents, replace_values
from tests.llm.texts import documents, odd_rows

KEY = b"test"


@pytest.mark.parametrize("size", [1, 2, 3, 10, 97, 1000])
def test_permutes_the_whole_range(size):
    moved = [permute(k, size, KEY, "x") for k in range(size)]
    assert sorted(moved) == list(range(size))
    assert [permute(k, size, KEY, "x", back=True) for k in moved] == list(range(size))


@given(st.integers(10**11, 10**18 - 1).map(str))
def test_cards_stay_valid_and_come_back(digits):
    card = digits + check_digit(digits)
    new = pseudonym("card", card, KEY)
    assert len(new) == len(card) and check_digit(new[:-1]) == new[-1] and pseudonym("card", new, KEY, back=True) == card


# All personal values below are made up for the test.
@pytest.mark.parametrize("kind,value", [("phone", "+1 (017) 555-7713"), ("address", "97.51.17.173"), ("date", "2024-02-29"), ("date", "31.12.1999"), ("email", "Jo.Doe-42")])
def test_other_kinds_keep_their_format(kind, value):
    new = pseudonym(kind, value, KEY)
    shape = lambda x: re.sub(r"[A-Z]", "A", re.sub(r"[a-z]", "a", re.sub(r"\d+" if kind == "address" else r"\d", "9", x)))
    assert new != value and shape(new) == shape(value) and pseudonym(kind, new, KEY, back=True) == value


@pytest.mark.parametrize("text,wanted", [
    ("4111111111111111 12/27", "<card> 12/27"),
    ("4111111111111111 123", "<card> 123"),
    ("12 4111111111111111", "12 <card>"),
    ("12 4111 1111 1111 1111 123", "12 <card> 123"),
    ("12 12 12 12 4111 1111 1111 1111", "12 12 12 12 <card>"),
    ("4111-1111-1111-1111 2027-01-10", "<card> <date>"),
    ("4111111111111112 12/27", "4111111111111112 12/27"),
])
def test_cards_beside_other_numbers(text, wanted):
    assert replace_values(text, lambda kind, value: f"<{kind}>") == wanted


@pytest.mark.parametrize("text,wanted", [
    ("call +44 20 7946 0958 now", "call <phone> now"),
    ("+49 30 901820, +33 1 23 45 67 89", "<phone>, <phone>"),
    ("(555) 010-7788 or 555-010-7788 or 555.010.7788", "<phone> or <phone> or <phone>"),
    ("part 1-555-010-7788-2, 555-010.7788", "part 1-555-010-7788-2, 555-010.7788"),
    ("GB29 NWBK 6016 1331 9268 19 AS OF TODAY", "<iban> AS OF TODAY"),
    ("DE89370400440532013000. DE88370400440532013000", "<iban>. DE88370400440532013000"),
    ("ssn 123-45-6789, 000-45-6789, 123-45-6789-1", "ssn <ssn>, 000-45-6789, 123-45-6789-1"),
    ("3/14/1990, 03/14/1990, 14/3/1990, 14/14/1990, 2/30/1990", "<date>, <date>, <date>, 14/14/1990, 2/30/1990"),
])
def test_written_in_many_ways(text, wanted):
    assert replace_values(text, lambda kind, value: pseudonym(kind, value, KEY) and f"<{kind}>") == wanted


@pytest.mark.parametrize("kind,value", [
    ("phone", "+44 20 7946 0958"), ("phone", "+49 30 901820"), ("phone", "(555) 010-7788"), ("ssn", "667-01-0001"), ("ssn", "665-99-9999"),
    ("iban", "GB29 NWBK 6016 1331 9268 19"), ("iban", "DE89370400440532013000"), ("date", "3/14/1990"), ("date", "12/14/1990"), ("date", "1/2/1990"), ("date", "14/3/1990"),
])
def test_pseudonyms_are_found_again_and_lead_back(kind, value):
    new = pseudonym(kind, value, KEY)
    shape = lambda x: re.sub(r"\d", "9", re.sub("[A-Z]", "A", x))
    assert new != value and shape(new) == shape(value)
    assert replace_values(new, lambda found, text: pseudonym(found, text, KEY, back=True)) == value


def test_phone_numbers_are_linked_across_spellings():
    digits = lambda value: re.sub(r"\D", "", pseudonym("phone", value, KEY))[-10:]
    assert len({digits(x) for x in ("+1 555 010 7788", "+15550107788", "(555) 010-7788", "555.010.7788")}) == 1
    assert digits("+44 20 7946 0958") == digits("+442079460958")


def test_documents(spark):
    rows = odd_rows() + [
        (50, "card 4111 1111 1111 1111, again 4111111111111111; not 4111111111111112; ip 10.0.0.7, 300.1.1.1; on 2023-02-30 and 2023-02-28"),
        (51, "mail jo@mail.example.com from 10.0.0.7!! +1 (017) 555-7713 v1.2.3.4.5"),
    ]
    found = {r.doc_id: r for r in pseudonymise_documents(documents(spark, rows), "k").where("doc_id is not null").collect()}
    a, b = found[50], found[51]
    assert (a.card, a.address, a.date, a.phone, a.email) == (2, 1, 1, 0, 0) and (b.address, b.phone, b.email) == (1, 1, 1)
    first, second = re.search(r"card ([\d ]+), again (\d+);", a.text).groups()
    assert first.replace(" ", "") == second != "4111111111111111"
    assert "4111111111111112" in a.text and "300.1.1.1" in a.text and "2023-02-30" in a.text and "2023-02-28" not in a.text
    assert re.search(r"ip ([\d.]+),", a.text)[1] == re.search(r"from ([\d.]+)!!", b.text)[1] != "10.0.0.7"
    assert "@mail.example.com" in b.text and "v1.2.3.4.5" in b.text
    for r in rows[:17]:
        if r[0] not in (None, 2, 7):
            assert found[r[0]].text == r[1]


def test_empty_table(spark):
    assert pseudonymise_documents(documents(spark, []), "k").count() == 0
