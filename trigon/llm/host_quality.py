"""Quality rules for documents and for the hosts they come from.

Every document is measured by rules of its own. A host whose documents break
a rule at a high rate is rejected with all its documents. Rates of small
hosts are unreliable, so each is drawn towards the rate that is usual among
hosts by a beta prior fitted to the hosts themselves. Only DataFrame
functions are used, so the measures run inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trigon.llm.texts import let, stored

BLANKS = "[\\x20\\x09-\\x0D]+"
WINDOW = 8  # words
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Each rule: whether a document with the given measures breaks it.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "n_symbols > n_words AND n_words > 0",
}
BASE_FAILED = f"({RULES['few_words']}) OR ({RULES['repeated_words']})"
MAX_HOST_RATE = 0.8


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, BLANKS), "")


def _repeated_words(words: Column) -> Column:
    """Words inside windows of eight words that occur twice or more, the first occurrence included."""

    def covered(hashes: Column) -> Column:
        # Equal windows are neighbours once sorted; each start covers the words up to the next start.
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(r: Column) -> Column:
            def again(x: Column, k: Column) -> Column:
                same = [F.coalesce(F.get(r, k + step)["h"] == x["h"], F.lit(False)) for step in (-1, 1)]
                return F.when(same[0] | same[1], x["i"])

            return F.sort_array(F.array_compact(F.transform(r, again)))

        def total(s: Column) -> Column:
            parts = F.transform(s, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(s, k + 1) - at, F.lit(WINDOW))))
            return F.aggregate(parts, F.lit(0), lambda a, b: a + b)

        return let(let(ranked, starts), total)

    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    repeated = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    return F.when(F.size(words) < WINDOW, 0).otherwise(repeated)


def measures(text: Column) -> Column:
    """A struct of the ``MEASURES`` of a text, all bigint; a null text has no words and no lines."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    of_words = let(
        _words(text),
        lambda w: F.struct(F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"), _repeated_words(w).alias("repeated")),
    )
    made = let(
        of_words,
        lambda w: F.struct(
            w["n"].cast("bigint").alias("n_words"),
            w["chars"].cast("bigint").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
            w["repeated"].cast("bigint").alias("n_repeat_words"),
        ),
    )
    return made


def rejected_hosts(measured: DataFrame, host_col: str = "host", max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Hosts of which more than ``max_rate`` of the documents are expected to break one of the rules.

    ``measured`` has a host and the ``MEASURES`` per document. For each rule,
    a beta distribution with the mean and variance of the hosts' rates is the
    prior; a host's rate is the mean of its posterior. The part of the variance
    that chance alone gives to hosts with few documents is taken off first.
    Where rates vary no more than that, each host has the common rate. Documents without a host
    belong to none, so they reject nothing and are never rejected here.
    """
    failed = [F.sum(F.expr(rule).cast("bigint")).alias(name) for name, rule in RULES.items()]
    hosts = measured.filter(F.col(host_col).isNotNull()).groupBy(F.col(host_col).alias("host"))
    hosts = stored(hosts.agg(F.count(F.lit(1)).alias("n"), *failed), "hosts")
    chance = F.avg(1 / F.col("n")).alias("chance")
    spread = hosts.agg(chance, *(f(F.col(r) / F.col("n")).alias(f"{k}_{r}") for r in RULES for k, f in (("mean", F.avg), ("var", F.var_pop))))
    prior = spread.first()  # two numbers per rule and one for all
    bad = F.lit(False)
    for rule in RULES:
        mean = prior[f"mean_{rule}"] or 0.0
        # Rates of hosts that are all alike vary by mean * (1 - mean) / n.
        var = (prior[f"var_{rule}"] or 0.0) - mean * (1 - mean) * (prior.chance or 0.0)
        if var > 1e-12:
            weight = max(mean * (1 - mean) / var - 1, 0.0)
            rate = (F.col(rule) + mean * weight) / (F.col("n") + weight)
        else:
            rate = F.lit(mean)
        bad |= rate > max_rate
    return stored(hosts.filter(bad).select("host"), "rejected-hosts")


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Per row of ``docs``: ``id_col``, the measures, ``base_failed``, ``host_rejected`` and ``kept``.

    A document is kept if it passes the base rules and its host is not
    rejected. Repeated rows are judged, and count for their host, each on
    their own. An empty table gives an empty result.
    """
    measured = docs.select(F.col(id_col), F.col(host_col).alias("host"), measures(F.col(text_col)).alias("m"))
    measured = stored(measured.select(id_col, "host", "m.*"), "measures")
    bad = rejected_hosts(measured).withColumn("host_rejected", F.lit(True))
    judged = measured.join(bad, "host", "left").withColumn("base_failed", F.expr(BASE_FAILED))
    rejected = F.coalesce("host_rejected", F.lit(False))
    return judged.select(
        id_col, *MEASURES, "base_failed", rejected.alias("host_rejected"), (~F.col("base_failed") & ~rejected).alias("kept")
    )


def keep_good_documents(docs: DataFrame, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps, with all their columns.

    The texts are measured twice, once for the hosts and once for the rows,
    which moves no text between machines.
    """
    measured = docs.select(F.col(host_col).alias("host"), measures(F.col(text_col)).alias("m")).select("host", "m.*")
    bad = rejected_hosts(measured)
    few_or_repeated = let(
        measures(F.col(text_col)), lambda m: (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])
    )
    return docs.filter(~few_or_repeated).join(bad, docs[host_col] == bad["host"], "left_anti")
