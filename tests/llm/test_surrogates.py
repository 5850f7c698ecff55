"""Surrogates hide every entity, keep formats, and tell entities apart. All personal data here is made up."""

from __future__ import annotations

import re

from patronage.llm import surrogates
from patronage.llm.surrogates import FEMALE_NAMES, MALE_NAMES, assign_surrogates, replace_personal_data

ENTITIES = ["ann.lee@mail.example.com", "Ann.Lee@mail.example.com", "+1 (988) 555-2485", "+1 988 555 2485", "4785380592391141",
            "10.20.30.40", "Mrs. Ada Stone", "Mr. Ned Stone", "иван@mail.example.org", "555-123-4567"]


def test_every_entity_is_replaced_in_its_format(spark):
    rows = [(i, f"Call {e}, or not.\n{ENTITIES[0]} wrote {e}") for i, e in enumerate(ENTITIES)]
    rows += [(20, None), (21, ""), (22, "nothing 12 here, v1.2.3"), (23, ENTITIES[5] + "."), (24, "words " * 30_000 + ENTITIES[4]), (0, rows[0][1])]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id bigint, text string, entity string")
    out = replace_personal_data(docs, "k")
    assert out.columns == docs.columns
    got = out.collect()
    assert len(got) == len(rows) and sum(r.doc_id == 0 for r in got) == 2
    text = {r.doc_id: r.text for r in got}
    for e in ENTITIES:
        assert not any(e in (t or "") for t in text.values()), e
    assert text[20] is None and text[21] == "" and text[22] == rows[12][1]
    swap = {i: re.match(r"Call (.*), or not\.\n(.*) wrote (.*)", text[i], re.S).groups() for i in range(len(ENTITIES))}
    assert all(a == c and b == swap[0][0] for a, b, c in swap.values())
    new = [swap[i][0] for i in range(len(ENTITIES))]
    assert new[0] == new[1] and re.sub(r"\D", "", new[2]) == re.sub(r"\D", "", new[3])
    assert len(set(new)) == len(ENTITIES) - 1
    for i in (2, 3, 4, 9):
        assert re.sub(r"\d", "0", new[i]) == re.sub(r"\d", "0", ENTITIES[i])
    assert new[6].split()[1] in FEMALE_NAMES and new[7].split()[1] in MALE_NAMES
    assert re.fullmatch(r"[а-я]{4}@.*", new[8])
    assert text[23] == new[5] + "." and text[24].endswith(new[4])


def test_collisions_are_resolved(spark, monkeypatch):
    """With two letters to choose from, first tries collide."""
    monkeypatch.setattr(surrogates, "ALPHABETS", ["ab", "0123456789"])
    entities = spark.createDataFrame([(f"{a}{b}{c}@1.aa",) for a in "ab" for b in "ab" for c in "ab"], "entity string")
    rows = assign_surrogates(entities, "k").collect()
    assert len({r.surrogate for r in rows}) == 8 and all(r.surrogate != r.entity for r in rows)


def test_empty_table(spark):
    assert replace_personal_data(spark.createDataFrame([], "doc_id bigint, text string"), "k").collect() == []


def test_common_forms_are_found(spark):
    phones = ["+49 30 12345678", "0171 2345678", "+33 1 23 45 67 89", "01 23 45 67 89", "5551234567", "(030) 1234567", "+49 (0)30 1234-5678", "91 123 45 67", "1-555-123-4567", "612 34 56 78"]
    names = ["Mr. Juan Carlos Garcia", "Mr. J. Smith", "Prof. Dr. Ida Kern", "Frau von Stein"]
    kept = ["on 01.02.2023 12:30", "on 2023-01-02 12:30", "at 1700000000 s", "pi is 3.1415926535", "order #5551234567"]
    docs = spark.createDataFrame([(i, f"Ask {e}, now") for i, e in enumerate(phones + names + kept)], "doc_id int, text string")
    text = {r.doc_id: r.text for r in replace_personal_data(docs, "k").collect()}
    for i, e in enumerate(phones):
        assert text[i] != f"Ask {e}, now" and re.sub(r"\d", "0", text[i]) == re.sub(r"\d", "0", f"Ask {e}, now"), e
        assert sum(a != b for a, b in zip(text[i], f"Ask {e}, now")) > 3, e
    for i, e in enumerate(names, len(phones)):
        assert not set(re.findall(r"[A-Z]\w{3,}", e)) - {"Prof", "Frau"} & set(re.findall(r"\w+", text[i])), text[i]
    for i, e in enumerate(kept, len(phones + names)):
        assert text[i] == f"Ask {e}, now"


def test_ordinary_numbers_stay(spark):
    kept = ["the war of 1914-1918", "from 1990-1995", "1914 1918 1939 1945", "25 000 people", "12.500 Euro", "10.125 kg", "pages 123-145", "S. 123-1456", "123 456 789 votes", "1.234.567.890",
            "ISBN 978-3-16-148410-0", "ISBN 3-16-148410-X", "ISBN: 0306406152", "978-0-306-40615-7", "a Dr. Pepper", "1700000000000 ms", "8000000000 people", "2020 2021 2022 2023", "§ 123-1234",
            "3.14159265358979", "1024x768", "9:30-10:45", "text 12 or 2024"]
    found = ["call 555-1234", "Phone: 555 1234", "Tel. 12 34 56", "fax 5551234", "(12) 345-6789"]
    docs = spark.createDataFrame([(i, f"It was {e}, then") for i, e in enumerate(kept + found)], "doc_id int, text string")
    text = {r.doc_id: r.text for r in replace_personal_data(docs, "k").collect()}
    assert [text[i] for i in range(len(kept))] == [f"It was {e}, then" for e in kept]
    assert not [e for i, e in enumerate(found, len(kept)) if text[i] == f"It was {e}, then"]


def test_a_surname_keeps_its_surrogate(spark):
    docs = spark.createDataFrame([(1, "Mr. John Smith met Mr. Smith, Mr Smith and Dr. John Smith. Smith's hat; Smithson."), (2, "Smith alone, Mrs. Smith-Lee")], "doc_id int, text string")
    text = {r.doc_id: r.text for r in replace_personal_data(docs, "k").collect()}
    first, last = re.match(r"Mr\. (\w+) (\w+) met", text[1]).groups()
    assert text[1] == f"Mr. {first} {last} met Mr. {last}, Mr {last} and Dr. {first} {last}. {last}'s hat; Smithson."
    assert first in MALE_NAMES and last != "Smith" and text[2].startswith("Smith alone, Mrs. ") and "Lee" not in text[2]


def test_letters_of_every_script_are_replaced(spark):
    addresses = ["王小明@mail.example", "محمد@mail.example", "राम@mail.example", "დავით@mail.example"]
    rows = assign_surrogates(spark.createDataFrame([(a,) for a in addresses], "entity string"), "k").collect()
    assert len(rows) == 4
    for r in rows:
        assert sum(a == b for a, b in zip(r.entity.split("@")[0], r.surrogate)) < 2
