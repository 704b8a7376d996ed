"""Quality rules learned from labelled documents, as ordered conditions that Spark evaluates.

Each document gets a few statistics. Sequential covering then learns a decision list that rejects
documents: a rule grows by the condition that separates best among the labelled documents no earlier
rule covers, is pruned on documents it was not grown on, and joins the list while it is precise enough.
All counting is done by Spark; what reaches the place where the job was started is one row per
statistic and bin.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.tables import stored

_WHITE = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"
_BINS = 32

#: Statistics that rules may use, as shares that do not depend on a text's length, and the length itself.
FEATURES = {
    "words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "shout_share": "n_shouts / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
}


def features() -> dict[str, Column]:
    """The statistics that rules may use, as columns."""
    return {name: F.expr(expression) for name, expression in FEATURES.items()}


@dataclass(frozen=True)
class Condition:
    """``feature >= limit``, or ``feature < limit`` when ``below``."""

    feature: str
    limit: float
    below: bool

    def column(self) -> Column:
        value = F.col(self.feature)
        return value < self.limit if self.below else value >= self.limit


Rule = tuple[Condition, ...]


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of each text; a null text counts as empty.

    Words are runs without ASCII white space. ``n_dup_lines`` counts lines with a word that equal an
    earlier line; ``n_repeat_words`` counts words inside a run of three words that the text has more than
    once. Runs are compared by a 64-bit hash of their words.
    """
    text = F.coalesce("text", F.lit(""))
    bare = F.translate(text, _WHITE, " " * len(_WHITE))
    words = docs.select(
        "doc_id",
        text.alias("text"),
        F.array_remove(F.split(bare, " "), "").alias("w"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_WHITE)) != "").alias("lines"),
    )

    def run(i: Column) -> Column:
        return F.struct(F.xxhash64(*(F.get("w", i + k) for k in range(3))).alias("h"), i.alias("i"))

    counted = words.select(
        "doc_id",
        F.size("w").cast("bigint").alias("n_words"),
        F.length(F.array_join("w", "")).cast("bigint").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", _SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("n_capitals"),
        F.regexp_count("text", F.lit("!!")).alias("n_shouts"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.when(F.size("w") > 3, F.sort_array(F.transform(F.sequence(F.lit(0), F.size("w") - 3), run))).alias("runs"),
    )
    # Equal runs are neighbours now; a run that equals the one before or after it is repeated.
    after = F.zip_with("runs", F.slice("runs", 2, F.size("runs")), lambda a, b: F.struct(a["h"], a["i"], (a["h"] == b["h"]).alias("again")))
    marked = counted.withColumn("marked", after)
    before = F.concat(F.array(F.lit(None).cast("bigint")), F.col("runs.h"))
    repeated = F.zip_with("marked", before, lambda a, h: F.when(a["again"] | (a["h"] == h), a["i"]))
    places = F.sort_array(F.array_compact(repeated))
    start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
    covered = F.aggregate(
        places,
        start,
        lambda acc, i: F.struct((acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n"), i.alias("last")),
        lambda acc: acc["n"],
    )
    return marked.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("bigint")).drop("runs", "marked")


def matches(rule: Rule) -> Column:
    """Whether a document fulfils all conditions of a rule."""
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def decision_list(rules: list[Rule]) -> Column:
    """The number of the first rule that a document fulfils, from 0; null when it fulfils none."""
    out = F.when(F.lit(False), F.lit(0))
    for number, rule in enumerate(rules):
        out = out.when(matches(rule), F.lit(number))
    return out


def _gain(bad: int, good: int, bad_before: int, good_before: int) -> float:
    """What a condition adds to a rule: documents still rejected rightly, times how much surer that is."""
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad_before / (bad_before + good_before)))


def learn_rules(
    labelled: DataFrame, work_dir: str, max_rules: int = 8, max_conditions: int = 3, precision: float = 0.9, least: int = 5
) -> list[Rule]:
    """Learn a decision list that rejects documents with ``quality`` 0 and spares those with 1.

    ``labelled`` holds ``doc_id``, ``quality`` and the statistics. Two thirds of the rows grow rules, the
    others prune them. A rule is kept if at least ``least`` of the latter fulfil it, ``precision`` of them
    with quality 0; the first rule that is not ends the list. Other labels and missing values are
    ignored. Without rows there are no rules.
    """
    names = list(FEATURES)
    known = labelled.where(F.col("quality").isin(0, 1)).select(
        (F.col("quality") == 0).cast("int").alias("bad"),
        (F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0).alias("grows"),
        *(value.alias(name) for name, value in features().items()),
    )
    known = stored(known, work_dir)
    steps = F.array(*(F.lit(k / _BINS) for k in range(1, _BINS)))
    # Limits from the bad rows too, since what tells them apart may be rare among all.
    found = known.agg(
        *(F.percentile_approx(f, steps, 10_000).alias(f) for f in names),
        *(F.percentile_approx(F.when(F.col("bad") == 1, F.col(f)), steps, 10_000).alias(f"{f}_bad") for f in names),
    ).first()
    limits = {f: sorted({float(x) for limits in (f, f"{f}_bad") for x in found[limits] or []}) for f in names}

    def bin_of(feature: str) -> Column:
        """How many of the limits a value reaches."""
        reached = F.filter(F.array(*map(F.lit, limits[feature])).cast("array<double>"), lambda limit: limit <= F.col(feature))
        return F.size(reached)

    binned = stored(known.withColumn("bins", F.array(*map(bin_of, names))), work_dir)

    def best_condition(rows: DataFrame) -> Condition | None:
        counts = rows.select("bad", F.posexplode("bins")).groupBy("pos", "col").agg(F.sum("bad").alias("bad"), F.count("*").alias("all"))
        table: dict[int, dict[int, tuple[int, int]]] = {}
        for r in counts.collect():
            table.setdefault(r["pos"], {})[r["col"]] = (r["bad"], r["all"] - r["bad"])
        best, most = None, 1e-9
        for pos, bins in table.items():
            bad_all, good_all = (sum(b[k] for b in bins.values()) for k in (0, 1))
            bad = good = 0
            for bin_, limit in enumerate(limits[names[pos]]):
                bad, good = bad + bins.get(bin_, (0, 0))[0], good + bins.get(bin_, (0, 0))[1]
                for below, b, g in ((True, bad, good), (False, bad_all - bad, good_all - good)):
                    if bad_all and (gain := _gain(b, g, bad_all, good_all)) > most:
                        best, most = Condition(names[pos], limit, below), gain
        return best

    rules: list[Rule] = []
    left = binned
    while len(rules) < max_rules:
        rule: Rule = ()
        rows = left.where("grows")
        while len(rule) < max_conditions and (condition := best_condition(rows.where(matches(rule)))):
            rule += (condition,)
        if not rule:
            break
        sums = [(F.sum(F.when(matches(rule[:k]), F.col("bad"))), F.count_if(matches(rule[:k]))) for k in range(1, len(rule) + 1)]
        checked = left.where(~F.col("grows")).agg(*(c for pair in sums for c in pair)).first()
        pairs = [(checked[2 * k] or 0, checked[2 * k + 1]) for k in range(len(rule))]
        # The shortest form whose precision is as good as any.
        size = max(range(len(rule)), key=lambda k: ((pairs[k][0] + 1) / (pairs[k][1] + 2), -k))
        bad, total = pairs[size]
        if total < least or bad < precision * total:
            break
        rules.append(rule[: size + 1])
        left = left.where(~matches(rules[-1]))
    return rules
