"""Which parts of a text get surrogates.  All personal data here is made up for the test."""

import re

import pytest

from corpuslex.llm import surrogates


def replaced(spark, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in surrogates.replace_private(docs, b"key").orderBy("doc_id").collect()]


def test_a_surname_stays_one_person(spark):
    one, two = replaced(spark, "Mr John Smith met Smith. Mr Smith left. John Smith called, and Smithson too.", "Ms SMITH wrote.")
    first, last = re.match(r"Mr (\w+n) (\w+h) met", one).groups()
    assert one == f"Mr {first} {last} met {last}. Mr {last} left. {first} {last} called, and Smithson too."
    assert two == f"Ms {last.upper()} wrote." and last != "Smith" and first != "John"


def test_names_are_found_by_labels_and_addresses(spark):
    texts = replaced(spark, "Author: Jane Q. Doe\nDoe wrote this.", 'To: "Max Muster" <m.muster@mail.example>, Muster', "Name: unknown. From: here")
    assert not re.search("Jane|Doe", texts[0]) and texts[0].startswith("Author: ") and " Q. " in texts[0]
    assert not re.search("Max|Muster|m.muster", texts[1])
    assert texts[2] == "Name: unknown. From: here"


@pytest.mark.parametrize("text", [
    "on 2024-01-15 and 12.05.2023, 01/02/2024 too", "a population of 1234567", "the years 1999 2000 2001", "ISBN 9783161484100", "pages 12-15, 300 450 12",
])
def test_ordinary_numbers_stay(text):
    assert surrogates.entities(text) == []


@pytest.mark.parametrize("number", ["+49 30 1234567", "(030) 123 4567", "030 1234567", "555-123-4567", "٠٣٠ ١٢٣٤٥٦٧", "০১৭১২-৩৪৫৬৭৮"])
def test_phone_numbers_are_replaced_in_every_script(spark, number):
    (text,) = replaced(spark, f"call {number} now")
    assert text != f"call {number} now" and len(text) == len(f"call {number} now")
    assert [c.isdecimal() for c in text] == [c.isdecimal() for c in f"call {number} now"]
