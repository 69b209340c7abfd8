"""Quality rules that judge documents one by one and by the host they come from.

Every document is measured whole. Two limits never depend on the host: too few
words, and too many words inside repeated three-word windows. The remaining
rules have a normal and a strict limit. Their failures are added up per host
(the ``source`` column); each host's failure rate is drawn towards the rate of
all hosts with a beta prior fitted to the hosts themselves, so that a host with
few documents is not condemned by one of them. Documents of hosts whose rate
is then still high must keep the strict limits.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deltafeed.llm.staging import staged
from deltafeed.llm.words import map_texts, mix, owners, span_hashes, windows, within, word_spans

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# rule: (measure, normal limit, strict limit); a document fails above the limit.
RULES = {
    "symbols": ("n_symbols / greatest(n_words, 1)", 0.3, 0.15),
    "duplicate_lines": ("n_dup_lines / greatest(n_lines, 1)", 0.5, 0.3),
    "long_words": ("word_chars / greatest(n_words, 1)", 14.0, 12.0),
    "shouting": ("n_shouts / greatest(n_words, 1)", 0.3, 0.15),
}

# A host is judged strictly when its shrunk failure rate is above this.
BAD_HOST_RATE = 0.5

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, n_lines bigint, n_shouts bigint"
)


def repeated_lines(data, offsets, inside_words):
    """Per text: lines with a word, and those equal to an earlier one."""
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, offsets[1:]]))
    words = np.zeros(len(data) + 1, np.int64)
    np.cumsum(inside_words, out=words[1:])
    full = words[ends] > words[starts]
    starts, ends = starts[full], ends[full]
    text = np.searchsorted(offsets, starts, "right") - 1
    keys = mix(span_hashes(data, starts, ends) + text.astype(np.uint64))
    lines = np.bincount(text, minlength=len(offsets) - 1)
    distinct = np.bincount(text[np.unique(keys, return_index=True)[1]], minlength=len(offsets) - 1)
    return lines, lines - distinct


def repeated_words(hashes, firsts):
    """Per text: words inside three-word windows that occur twice or more in it."""
    keys, begins = windows(hashes, firsts, 3)
    keys = mix(keys + owners(firsts)[begins].astype(np.uint64))
    order = np.argsort(keys)
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    repeated = begins[order[same[1:] | same[:-1]]]
    covered = np.zeros(len(hashes), bool)
    for k in range(3):
        covered[repeated + k] = True
    return within(covered, firsts)


def measures(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The measures of each text, as named in MEASURES."""
    starts, ends, firsts = word_spans(data, offsets)
    inside = np.zeros(len(data) + 1, np.int8)
    np.add.at(inside, starts, 1)
    np.subtract.at(inside, ends, 1)
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    lines, duplicates = repeated_lines(data, offsets, inside)
    return {
        "n_words": np.diff(firsts),
        "word_chars": within(inside & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": within(SYMBOLS[data], offsets),
        "n_dup_lines": duplicates,
        "n_repeat_words": repeated_words(span_hashes(data, starts, ends), firsts),
        "n_lines": lines,
        "n_shouts": within(data[ends - 1] == ord("!"), firsts),
    }


def measure_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``host`` and the measures of every document's whole text."""
    return map_texts(docs, {"doc_id": docs["doc_id"], "host": docs["source"]}, docs["text"], measures, MEASURES)


def host_rates(measured: DataFrame) -> DataFrame:
    """Each host's documents, failures and shrunk failure rate.

    The prior's mean and strength follow from the mean and spread of the
    hosts' own rates (method of moments, hosts weighted by size).
    """
    hosts = measured.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("fails").cast("long")).alias("failed"))
    fit = hosts.agg(
        F.sum("n").alias("n"),
        F.sum("failed").alias("failed"),
        F.count("*").alias("hosts"),
        F.sum(F.col("failed") * F.col("failed") / F.col("n")).alias("squares"),
    ).first()
    n = fit.n or 1
    mean = min(max((fit.failed or 0) / n, 1e-6), 1 - 1e-6)
    # Spread between hosts beyond what chance gives within them.
    chance = mean * (1 - mean) * fit.hosts / n
    spread = max((fit.squares or 0) / n - mean * mean - chance, 1e-6)
    strength = max(mean * (1 - mean) / spread - 1, 1.0)
    return hosts.withColumn("host_rate", (F.col("failed") + mean * strength) / (F.col("n") + strength))


def judge_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row per document with its measures, its host's shrunk failure rate and the verdict.

    ``base_failed`` marks too few words or too much repetition, ``kept`` the
    final verdict. Null and empty texts have no words and fail. Documents
    without a source share one host. Repeated rows are judged like any other;
    an empty table gives no rows. Other columns of ``docs`` are not read.
    """
    measured = measure_documents(docs)
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    fails, fails_strict = F.lit(False), F.lit(False)
    for value, limit, strict in RULES.values():
        fails, fails_strict = fails | (F.expr(value) > limit), fails_strict | (F.expr(value) > strict)
    measured = staged(
        spark,
        measured.withColumns({"base_failed": base_failed, "fails": base_failed | fails, "fails_strict": fails_strict}),
        "quality-rules",
    )
    rates = host_rates(measured).select(F.col("host").alias("rated"), "host_rate")
    judged = measured.join(rates, F.col("host").eqNullSafe(F.col("rated")))
    kept = ~F.col("fails") & ~((F.col("host_rate") > BAD_HOST_RATE) & F.col("fails_strict"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", kept.alias("kept"), "host", "host_rate",
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep; a doc_id that has any rejected row goes with all of its rows."""
    verdicts = judge_documents(spark, docs.select("doc_id", "source", "text"))
    rejected = verdicts.where(~F.col("kept")).select(F.col("doc_id").alias("rejected_id"))
    return docs.join(rejected.hint("shuffle_hash"), docs["doc_id"] == F.col("rejected_id"), "left_anti")


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every row of ``documents``."""
    return judge_documents(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"))
