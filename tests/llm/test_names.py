"""Surrogates of people's names, and of addresses whose format leaves few places."""

import re
import string

import pytest

from vitrine.llm import personal_data, surrogates


def replaced(spark, texts, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in surrogates.replace_personal_data(docs, key="k", **options).orderBy("doc_id").collect()]


def test_names_keep_their_surrogates_without_title_and_in_parts(spark):
    # Made-up people.
    rows = [(1, "John Smith rang. Mr John Smith called. Smith left, SMITH's dog too. Mr Smith's car and John stayed; Smithson did not."),
            (2, "Mrs Anna Smith met Mr Jones. Jones smiled at Anna.")]
    found = surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), key="k").collect()
    one, two = (next(r.text for r in found if r.doc_id == i) for i in (1, 2))
    given, family = re.match(r"(\w+) (\w+) rang", one).groups()
    assert one == (f"{given} {family} rang. Mr {given} {family} called. {family} left, {family.upper()}'s dog too. "
                   f"Mr {family}'s car and {given} stayed; Smithson did not.")
    anna, jones = re.match(rf"Mrs (\w+) {family} met Mr (\w+)\.", two).groups()
    assert two == f"Mrs {anna} {family} met Mr {jones}. {jones} smiled at {anna}."
    assert not {given, family, anna, jones} & {"John", "Smith", "Anna", "Jones"} and jones != family


def test_ordinary_words_stay(spark):
    # Made-up people.
    bear, question = replaced(spark, ["Mr Brown waved. The Brown bear slept. Brown bears do.", "Mr Will Smith came. Will you? Then Will left."])
    assert re.fullmatch(r"Mr (?!Brown)\w+ waved\. The Brown bear slept\. Brown bears do\.", bear)
    assert re.fullmatch(r"Mr (?!Will)(\w+) (?!Smith)\w+ came\. Will you\? Then \1 left\.", question)


def test_names_of_other_scripts_and_after_neutral_titles(spark):
    # Made-up people.
    text, = replaced(spark, ["Dr Jane Miller, Mrs Γεωργία Παπαδοπούλου and my name is Łukasz Żak"])
    assert re.fullmatch(r"Dr [A-Z][a-z]+ [A-Z][a-z]+, Mrs [Α-Ω][α-ω]+(?:να|ρα|νη|λη) [Α-Ω][α-ω]+ου and my name is [A-Z][a-z]+ [A-Z][a-z]+", text)
    assert not re.search("Jane|Miller|Γεωργία|Παπαδοπούλου", text)


def test_surrogates_stay_distinct_where_every_address_exists(spark):
    # Made-up addresses: all of one letter, of a letter and a digit, and all network masks of whole bytes.
    mails = [f"{c}@mail.example" for c in string.ascii_lowercase + "éè"]
    mails += [f"{c}{d}@mail.example" for c in string.ascii_lowercase for d in range(10)]
    mails += [f"{c}@{d}.example" for c in string.ascii_lowercase for d in string.ascii_lowercase]  # every surrogate is real
    masks = [".".join("255" if i >> k & 1 else "0" for k in range(4)) for i in range(16)]
    found = replaced(spark, mails + masks)
    assert len(set(found)) == len(found) and not set(found) & set(mails + masks)
    assert all(re.fullmatch(r"\w+@\w+\.example|(\d+\.){3}\d+", x) for x in found)


@pytest.mark.parametrize("size", [1, 2, 3, 26, 1000])
def test_permutation_hits_every_number_once(size):
    assert sorted(surrogates.permuted("k", i, size) for i in range(size)) == list(range(size))


def test_a_hundred_thousand_entities_in_one_text():
    text = " ".join(f"10.{i >> 16}.{i >> 8 & 255}.{i & 255}" for i in range(100_000))
    assert len(personal_data.find_entities(text + " " + "a" * 1_000_000 + "@")) == 100_000


def test_columns_named_like_those_inside(spark):
    docs = spark.createDataFrame([(1, "write to a1@mail.example", 5, 6, 7), (1, None, 5, 6, 7)], "doc_id long, text string, version int, tries int, row int")
    rows = surrogates.replace_personal_data(docs, key="k").collect()
    assert [(r.doc_id, r.version, r.tries, r.row) for r in rows] == [(1, 5, 6, 7)] * 2 and sorted(r.n_replaced for r in rows) == [0, 1]
