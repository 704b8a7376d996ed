"""Replacement of personal data by surrogates of the same kind and format.

E-mail addresses, phone and card numbers, IP addresses, access keys, passwords and names after a title are
found by pattern, and so is every other mention of such a name in the same text. Each gets a surrogate drawn with a secret key from the entity's canonical form, so
the same person or number has the same surrogate in every document, however it is written. Letters are
replaced by letters of the same script and case, digits by digits, and a first name by one of the gender
that the title tells.

All distinct entities are then checked: a surrogate that two entities share, or that is itself an entity
of the corpus, is drawn again. Only documents with such an entity take part in a join; all others are
rewritten where they are.
"""

from __future__ import annotations

import bisect
import functools
import hashlib
import hmac
import random
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tributary.llm.tables import join_few, row_key, stored

MALE_TITLES = ("Mr", "Herr", "Monsieur", "Señor", "господин")
FEMALE_TITLES = ("Mrs", "Ms", "Frau", "Madame", "Señora", "госпожа")
#: First names by script and gender.
FIRST_NAMES = {
    ("latin", "male"): ("Adam", "Daniel", "David", "Leon", "Martin", "Oscar", "Paul", "Simon", "Thomas", "Victor"),
    ("latin", "female"): ("Alma", "Anna", "Clara", "Emma", "Eva", "Julia", "Laura", "Maria", "Nora", "Sara"),
    ("cyrillic", "male"): ("Антон", "Борис", "Виктор", "Иван", "Олег", "Павел", "Роман", "Степан"),
    ("cyrillic", "female"): ("Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Ольга", "Софья"),
}
#: Letters from which surrogates are drawn, vowels and consonants by script.
LETTERS = {"latin": ("aeiou", "bcdfghjklmnpqrstvwxyz"), "cyrillic": ("аеиоуыэюя", "бвгджзклмнпрстфхцчшщ")}

_TITLES = "|".join(sorted(MALE_TITLES + FEMALE_TITLES, key=len, reverse=True))
_NAME = r"[^\W\d_a-zà-öø-ÿа-я][^\W\d_]+"
_SECRETS = "password|passwd|pwd|token|secret|api_key"
#: For each kind of entity, a quick pattern that every text with one matches, and the entity's own pattern.
PATTERNS = (
    ("@", r"(?<![\w.+-])(?P<email>[\w+-][\w.+-]*@[\w-]+(?:\.[\w-]+)+)"),
    ("AKIA", r"\b(?P<access_key>AKIA[0-9A-Z]{16})\b"),
    # A set of first letters is found faster than a whole keyword without regard to case.
    (r"[APSTapst](?i:assword|asswd|wd|oken|ecret|pi_key)", rf"\b(?i:{_SECRETS})\s?[=:]\s?[\"']?(?P<secret>[\w+/-]{{8,}})"),
    (r"\d\.\d", r"(?<![\d.])(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?!\.?\d)"),
    (r"\d{4}", r"(?<![\d.+-])(?P<card>\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,4}\b)"),
    (r"\d{3}", r"(?<![\w.-])(?P<phone>(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)|\d{3})[ .-]\d{3}[ .-]\d{4})(?![\w-])"),
    (_TITLES, rf"\b(?P<title>{_TITLES})\.? (?:(?P<first>{_NAME}) )?(?P<surname>{_NAME})"),
)


@functools.lru_cache(maxsize=1 << len(PATTERNS))
def _any_of(patterns: tuple[str, ...]) -> re.Pattern:
    return re.compile("|".join(patterns))


_CAPITALISED = re.compile(rf"\b{_NAME}\b")


def _script(text: str) -> str:
    return "cyrillic" if re.search("[а-яё]", text, re.I) else "latin"


def entities(text: str | None) -> list[tuple[tuple[int, int], str, str]]:
    """Every entity in a text, in order: where it lies, its kind and its canonical form.

    A first name is of the kind ``male`` or ``female``, as the title before it tells. Names found after a
    title are also found where they stand without one.
    """
    possible = tuple(pattern for sign, pattern in PATTERNS if re.search(sign, text or ""))
    found, first_names, surnames = [], {}, {}
    for match in _any_of(possible).finditer(text) if possible else ():
        kind = match.lastgroup
        value = match[kind]
        if kind in ("phone", "card"):
            value = re.sub(r"\D", "", value)[-10 if kind == "phone" else 0 :]
        elif kind in ("email", "surname"):
            value = value.lower()
        if kind == "surname":
            surnames[value] = kind
            if match["first"]:
                gender, first = "male" if match["title"] in MALE_TITLES else "female", match["first"].lower()
                first_names.setdefault(first, gender)
                found.append((match.span("first"), gender, first))
        found.append((match.span(kind), kind, value))
    if surnames:
        names, known = first_names | surnames, list(found)
        for match in _CAPITALISED.finditer(text):
            if kind := names.get(match[0].lower()):
                at = bisect.bisect(known, match.end(), key=lambda e: e[0][0])
                if not at or known[at - 1][0][1] <= match.start():
                    found.append((match.span(), kind, match[0].lower()))
        found.sort()
    return found


def surrogate(kind: str, entity: str, key: bytes, attempt: int = 0) -> str:
    """The surrogate of a canonical form. Later attempts differ, and are longer where a format is used up."""
    seed = hmac.new(key, f"{kind}\0{entity}\0{attempt}".encode(), hashlib.sha256).digest()
    draw = random.Random(seed)
    if kind in ("male", "female"):  # later attempts join several names, so the names never run out
        names = [n.lower() for n in FIRST_NAMES[_script(entity), kind] if n.lower() != entity]
        return "".join(draw.choice(names) for _ in range(1 + attempt // 2))
    if kind == "ip":
        spans = {1: (1, 9), 2: (10, 99), 3: (100, 254)}
        return ".".join(str(draw.randint(*(spans[len(part)] if attempt < 8 else (1, 254)))) for part in entity.split("."))
    if kind == "card":
        digits = entity[0] + "".join(draw.choice("0123456789") for _ in entity[2:])
        total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
        return digits + str(-total % 10)  # a valid check digit
    start = 4 if kind == "access_key" else 0
    end = entity.rindex(".") if kind == "email" else len(entity)
    is_hex = kind == "secret" and re.fullmatch("[0-9a-f]+", entity)
    out = []
    for i, c in enumerate(entity):
        if c.isdigit() and start <= i < end:
            c = draw.choice("0123456789")
        elif c.isalpha() and start <= i < end:
            vowels, consonants = LETTERS[_script(c)]
            pool = "abcdef" if is_hex else (vowels if i % 2 else consonants) if kind == "surname" else vowels + consonants
            c = draw.choice(pool).upper() if c.isupper() else draw.choice(pool)
        out.append(c)
    if attempt >= 8 and kind != "phone":
        out.insert(start, "".join(draw.choice("bcdfghjk") for _ in range(attempt // 8)))
    return "".join(out)


def _written_like(value: str, found: str, kind: str) -> str:
    """A surrogate in the form in which the entity was written: its separators, or its capitals."""
    if kind in ("phone", "card"):
        digits = list(value)
        return "".join(reversed([digits.pop() if c.isdigit() and digits else c for c in reversed(found)]))
    if kind in ("male", "female", "surname"):
        return value.upper() if found.isupper() else value.capitalize()
    return value


def replace(text: str | None, key: bytes, attempts: dict[tuple[str, str], int]) -> tuple[str | None, int]:
    """The text with all entities replaced, and their number. ``attempts`` names entities drawn more than once."""
    out, at, found = [], 0, entities(text)
    for (start, end), kind, entity in found:
        value = surrogate(kind, entity, key, attempts.get((kind, entity), 0))
        out += [text[at:start], _written_like(value, text[start:end], kind)]
        at = end
    return (text if not found else "".join([*out, text[at:]])), len(found)


def _settled(found: DataFrame, key: bytes, work_dir: str) -> DataFrame:
    """``kind``, ``entity`` and ``attempt`` of all entities whose first surrogate was taken."""

    @pandas_udf("string")
    def draw(kinds: pd.Series, values: pd.Series, attempts: pd.Series) -> pd.Series:
        return pd.Series([surrogate(k, e, key, a) for k, e, a in zip(kinds, values, attempts, strict=True)], dtype=object)

    known = stored(found.select("kind", "entity").distinct(), work_dir)
    current = known.withColumn("attempt", F.lit(0))
    while True:
        current = stored(current.withColumn("value", draw("kind", "entity", "attempt")), work_dir)
        owners = current.groupBy("kind", "value").agg(F.min(F.struct("attempt", "entity"))["entity"].alias("owner"))
        real = known.select("kind", F.col("entity").alias("value"), F.lit(True).alias("real"))
        checked = current.join(owners, ["kind", "value"]).join(real, ["kind", "value"], "left")
        again = (F.col("owner") != F.col("entity")) | F.coalesce("real", F.lit(False))
        checked = stored(checked.select("kind", "entity", "attempt", again.alias("again")), work_dir)
        if checked.where("again").isEmpty():
            return checked.where("attempt > 0").select("kind", "entity", "attempt")
        current = checked.select("kind", "entity", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))


def replace_personal_data(docs: DataFrame, key: bytes, work_dir: str) -> DataFrame:
    """``doc_id``, the ``text`` with surrogates, and ``n_replaced``, the number of entities replaced.

    One row per input row. Texts without an entity, null and empty ones included, stay as they are. Without
    the key nobody can tell which surrogate stands for whom; with another key all surrogates differ.
    """

    @pandas_udf("array<struct<kind:string,entity:string>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "entity": e} for k, e in {(k, e) for _, k, e in entities(t)}] for t in texts], dtype=object)

    found = stored(docs.select(row_key().alias("row_key"), F.inline(find("text"))), work_dir)
    redrawn = stored(_settled(found, key, work_dir), work_dir)
    by_row = found.join(redrawn, ["kind", "entity"]).distinct().groupBy("row_key").agg(F.collect_list(F.struct("kind", "entity", "attempt")).alias("redrawn"))
    by_row = stored(by_row, work_dir)

    @pandas_udf("text string, n_replaced int")
    def rewrite(texts: pd.Series, redrawn: pd.Series) -> pd.DataFrame:
        rows = [replace(t, key, {(r["kind"], r["entity"]): r["attempt"] for r in (x if x is not None else ())}) for t, x in zip(texts, redrawn, strict=True)]
        return pd.DataFrame(rows, columns=["text", "n_replaced"])

    rows = join_few(docs.select("doc_id", "text", row_key().alias("row_key")), by_row, "row_key")
    return rows.select("doc_id", rewrite("text", "redrawn").alias("r")).select("doc_id", "r.*")
