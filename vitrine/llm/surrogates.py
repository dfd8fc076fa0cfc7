"""Replacing personal data by keyed surrogates of the same type, format, script and gender.

An entity gets the same surrogate wherever it occurs, so texts stay coherent, and different entities
get different ones, none of which is a real entity of the corpus.  Addresses, numbers and secrets are
permuted among all values of their format, which keeps them distinct; names are composed of syllables.
The few entities whose surrogate is taken all the same try again in a larger space; they are found
with joins over the distinct entities and reach the documents that hold them in a table.
"""

from __future__ import annotations

import functools
import hashlib
import math
import re
import secrets
import string
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.personal_data import canonical, find_entities
from vitrine.llm.storage import stored
from vitrine.llm.word_hashes import text_column
from vitrine.llm.workers import map_batches, ship_package
from vitrine.session import new_run_dir
from vitrine.tables import table_path

NAME_PARTS = ("given-m", "given-f", "family")
# Consonants and vowels that names are composed of, and how given and family names end.
SOUNDS = {"latin": ("bdfghklmnprstv", "aeiou"), "cyrillic": ("бвгдзклмнпрст", "аеиоу"), "greek": ("βγδζθκλμνπρστ", "αειου")}
ENDINGS = {
    ("given-m", "latin"): ("n", "r", "s", "rt", "ld", "k"), ("given-f", "latin"): ("na", "la", "ra", "ssa", "da", "ta"),
    ("given-m", "cyrillic"): ("н", "р", "й", "м", "слав"), ("given-f", "cyrillic"): ("на", "ра", "ла", "са", "я"),
    ("given-m", "greek"): ("νης", "ρης", "λος", "νος"), ("given-f", "greek"): ("να", "ρα", "νη", "λη"),
    ("family", "latin"): ("n", "ll", "rd", "son", "man", "ck"),
    ("family", "cyrillic"): ("нов", "рин", "лев", "ков"), ("family-f", "cyrillic"): ("нова", "рина", "лева", "кова"),
    ("family", "greek"): ("κης", "λος", "δης"), ("family-f", "greek"): ("κου", "λου", "δου"),
}
# From this attempt on, numbers and secrets get longer too: all values of their own length may be taken.
LENGTHEN_AFTER = 6
_CHUNK = 32


def _digest(key: str, *parts: object) -> int:
    return int.from_bytes(hashlib.blake2b(repr(parts).encode(), key=key.encode()[:64]).digest(), "big")


def permuted(key: str, index: int, size: int, *context: object) -> int:
    """A keyed permutation of the numbers below ``size``: a Feistel network, repeated until the result is in range."""
    half = max((size - 1).bit_length() + 1, 2) // 2
    mask = (1 << half) - 1
    while size > 1:
        left, right = index >> half, index & mask
        for step in range(6):
            left, right = right, left ^ (_digest(key, context, step, right) & mask)
        index = left << half | right
        if index < size:
            break
    return index


@functools.lru_cache(4096)
def _alike(char: str) -> str:
    """What may stand for a character: digits for digits, letters for letters of the same script and case, else itself."""
    for group in (string.digits, string.ascii_lowercase, string.ascii_uppercase):
        if char in group:
            return group
    block = map(chr, range(ord(char) // 64 * 64, ord(char) // 64 * 64 + 64))
    return "".join(c for c in block if c.isalpha() and c.islower() == char.islower()) if char.isalpha() else char


def _replaced(key: str, values: Sequence, choices: Sequence[Sequence], *context: object) -> list:
    """Each value replaced by one of its choices; different values give different results."""
    result, before = [], ""
    for at in range(0, len(values), _CHUNK):  # numbers of bounded size, also for very long values
        part, options = values[at:at + _CHUNK], choices[at:at + _CHUNK]
        index = 0
        for value, some in zip(part, options):
            index = index * len(some) + some.index(value)
        index = permuted(key, index, math.prod(map(len, options)), context, len(values), [some[0] for some in options], before)
        new = []
        for some in reversed(options):
            index, place = divmod(index, len(some))
            new.append(some[place])
        result += reversed(new)
        before = hashlib.blake2b(repr((before, part)).encode()).hexdigest()
    return result


def _like(key: str, text: str, *context: object, first: str = "") -> str:
    """A text of the same format; its first character stays within or outside of ``first``."""
    choices = [_alike(c) for c in text]
    if re.fullmatch(r"[0-9a-f]{16,}", text):
        choices = [c if c == string.digits else "abcdef" for c in choices]
    if first and text:
        choices[0] = first if text[0] in first else "".join(c for c in choices[0] if c not in first)
    return "".join(_replaced(key, text, choices, *context))


def _name(key: str, part: str, value: str, attempt: int) -> str:
    """A name of the same script and gender; every attempt adds a syllable."""
    script = "cyrillic" if re.search("[а-яё]", value) else "greek" if re.search("[α-ωά-ώ]", value) else "latin"
    feminine = part == "family" and script != "latin" and value.endswith(("а", "я", "ου"))
    consonants, vowels = SOUNDS[script]
    endings, number = ENDINGS["family-f" if feminine else part, script], _digest(key, part, value, attempt)
    number, ending = divmod(number, len(endings))
    name = ""
    for _ in range(2 + attempt):
        number, sound = divmod(number, len(consonants) * len(vowels))
        name += consonants[sound % len(consonants)] + vowels[sound // len(consonants)]
    return name + endings[ending]


def surrogate(key: str, kind: str, value: str, attempt: int = 0) -> str:
    """The canonical surrogate of a canonical entity."""
    longer = "0" * max(attempt - LENGTHEN_AFTER, 0)
    if kind in NAME_PARTS:
        return _name(key, kind, value, attempt)
    if kind == "email":
        local, _, domain = value.rpartition("@")
        host, _, top = domain.rpartition(".")
        return f"{_like(key, local + 'a' * attempt, kind, attempt)}@{_like(key, host, 'domain')}.{top}"
    if kind == "ip":
        return ".".join(map(str, _replaced(key, [int(octet) for octet in value.split(".")], [range(256)] * 4, kind, attempt)))
    if kind == "card":
        body = _like(key, value[:-1] + longer, kind, attempt, first="3456")
        # As far from the valid last digit as before: valid numbers stay valid.
        return body + str((int(value[-1]) - int(_check_digit(value[:-1])) + int(_check_digit(body))) % 10)
    if kind == "phone":
        code = max(len(value) - 10, 0)  # the country code stays
        return value[:code] + _like(key, value[code:] + longer, kind, attempt, first="23456789")
    return _like(key, value + longer, kind, attempt)


def _check_digit(body: str) -> str:
    """The last digit that makes a card number valid."""
    digits = [int(c) * (2 - i % 2) for i, c in enumerate(reversed(body))]
    return str(-sum(d // 10 + d % 10 for d in digits) % 10)


def _shown(kind: str, new: str, mention: str) -> str:
    """The surrogate in the mention's own case and separators."""
    if kind in ("card", "phone", "ssn"):
        digits = iter(new)
        return "".join(next(digits) if c.isdigit() else c for c in mention) + "".join(digits)
    if kind != "secret" and mention.isupper():
        return new.upper()
    return new.title() if kind in NAME_PARTS else new


def _entity_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(version, kind, value) for version, text in zip(batch.column(0).to_pylist(), text_column(batch.column(1)))
                for kind, value in {(k, canonical(k, text.as_py()[a:b])) for a, b, k in find_entities(text.as_py())}]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.string()))],
                                             names=["version", "kind", "value"])


def _surrogate_rows(key: str):
    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = [surrogate(key, *row) for row in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(new, pa.string())], names=["kind", "value", "attempt", "new"])
    return derive


def colliding_entities(entities: DataFrame, key: str, folder: str) -> DataFrame:
    """(kind, value, attempt) of the entities whose first surrogate was taken.

    A surrogate is taken if it is an entity itself, if an entity settled on it before, or if an entity
    of smaller value wants it at the same time.  Only entities without a surrogate go on, each time in a
    larger space.
    """
    known = stored(entities.select("kind", "value").distinct(), f"{folder}/known")
    taken = known.select("kind", F.col("value").alias("new"))
    current, retried, step = known, known.select("kind", "value", F.lit(0).alias("attempt")).limit(0), 0
    while not current.isEmpty():
        tried = current.select("kind", "value", F.lit(step).alias("attempt"))
        drawn = stored(map_batches(tried, _surrogate_rows(key), "kind string, value string, attempt int, new string"),
                       f"{folder}/drawn-{step}")
        settled = stored(drawn.groupBy("kind", "new").agg(F.min("value").alias("value")).join(taken, ["kind", "new"], "left_anti"),
                         f"{folder}/settled-{step}")
        if step:
            retried = retried.union(settled.select("kind", "value", F.lit(step).alias("attempt")))
        taken = taken.union(settled.select("kind", "new"))
        current = drawn.join(settled, ["kind", "value"], "left_anti").select("kind", "value")
        step += 1
    return retried


def _replace_udf(key: str):
    kind_of = pa.struct([("text", pa.string()), ("n", pa.int64())])

    @F.arrow_udf("text string, n long")
    def replace(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, others in batches:
            out = []
            for text, tries in zip(texts.to_pylist(), others):
                attempts = {(t["kind"], t["value"]): t["attempt"] for t in tries.as_py() or ()}
                parts, end = [], 0
                found = find_entities(text) if text else []
                for a, b, kind in found:
                    value = canonical(kind, text[a:b])
                    parts += [text[end:a], _shown(kind, surrogate(key, kind, value, attempts.get((kind, value), 0)), text[a:b])]
                    end = b
                out.append({"text": "".join([*parts, text[end:]]) if found else text, "n": len(found)})
            yield pa.array(out, kind_of)

    return replace


def replace_personal_data(docs: DataFrame, key: str | None = None, text: str = "text", count: str = "n_replaced") -> DataFrame:
    """Replace every detected entity in ``text`` by its surrogate and add the number of replacements.

    Detected are e-mail addresses, secrets assigned to a name, card numbers, IPv4 addresses, US social
    security numbers, phone numbers, and names after a title or a phrase such as "my name is".  Given and
    family names are replaced one by one, also where the same text has them without a title, unless an
    ordinary word is more likely there.  The same ``key`` gives the same surrogates in every run; without
    one a random key is drawn, so nobody can undo the replacement.

    NULL and empty texts stay as they are, and so does an empty table; texts are searched whole, however
    long.  All other columns and repeated rows are kept; an existing column named ``count`` is replaced.
    """
    spark, key = docs.sparkSession, key or secrets.token_hex(16)
    ship_package(spark)
    folder = new_run_dir(spark, "surrogates")
    versions = docs.select(F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    map_batches(versions, _entity_rows, "version long, kind string, value string").write.parquet(f"{folder}/entities")
    entities = spark.read.parquet(f"{folder}/entities")
    retried = colliding_entities(entities, key, folder)
    tries = stored(entities.distinct().join(retried, ["kind", "value"]).groupBy("version")
                   .agg(F.collect_list(F.struct("kind", "value", "attempt")).alias("tries")), f"{folder}/retried")
    joined = docs.join(tries, F.xxhash64(docs[text]) == tries["version"], "left")
    replaced = _replace_udf(key)(docs[text], tries["tries"])
    columns = [docs[c] for c in docs.columns if c not in (text, count)]
    new = joined.select(F.struct(*columns).alias("row"), replaced.alias("replaced"))
    return new.select(*(F.col("replaced.text").alias(text) if c == text else F.col("row")[c].alias(c) for c in docs.columns if c != count),
                      F.col("replaced.n").alias(count))


def documents_with_surrogates(spark: SparkSession, tables: str) -> DataFrame:
    """All documents with personal data replaced: doc_id, text and the number of replacements."""
    return replace_personal_data(spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text"))
