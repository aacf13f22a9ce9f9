"""Prediction by partial matching (Cleary and Witten, 1984), with the context trie as DataFrames.

An n-gram (``gram``) is a context plus the next byte, packed into an integer with the oldest byte
most significant. Level j of the trie holds the n-grams with j bytes of context. A byte unseen in a
context escapes to the next shorter context, which excludes the bytes seen in the longer one.

Every join and window has at most 256 rows per key, so the model can scale to any size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, shiftright

ALPHABET_SIZE = 256
MAX_ORDER = 6

# Probability formulas for a byte seen n times and for an escape, given d distinct non-excluded
# bytes with total count t: method C (Moffat, 1990) and method D (Howard, 1993).
ESCAPE_METHODS = {
    "C": ("{n} / ({t} + {d})", "{d} / ({t} + {d})"),
    "D": ("(2 * {n} - 1) / (2 * {t})", "{d} / (2 * {t})"),
}


def compute_ngram_log_probs(
    counts: DataFrame, order: int, escape: str = "D"
) -> DataFrame:
    """Compute the base-10 ``log_prob`` of the last byte of each ``gram`` given its context.

    ``counts`` has one row per ``gram`` of ``order`` + 1 bytes with its training count ``n``. It
    must contain every n-gram in the training text, plus any others to score with a count of 0.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    context_window = Window.partitionBy(shiftright("gram", 8))
    context_stats = {
        "total": F.sum("n").over(context_window),
        "kinds": count_if(col("n") > 0).over(context_window),
    }

    def suffix_expr(length: int) -> str:
        return f"gram & {(1 << 8 * length) - 1}"

    def get_level_counts(level: int) -> DataFrame:
        if level == order:
            return counts
        return counts.groupBy(expr(f"{suffix_expr(level + 1)} AS gram")).agg(
            F.sum("n").alias("n")
        )

    # ``after_escape`` is the log probability of an unseen byte after escaping from its context.
    uniform_log_prob = expr(f"-log10({ALPHABET_SIZE} - kinds)")
    nodes = (
        get_level_counts(0)
        .withColumns(context_stats)
        .withColumn("after_escape", uniform_log_prob)
    )
    for level in range(1, order + 1):
        lower_order = nodes.selectExpr(
            "gram AS suffix", "(n, total, kinds, after_escape) AS up"
        )
        backoff_log_prob = _log_probability(
            escape,
            "up.n",
            "(up.total - excluded)",
            "(up.kinds - kinds)",
            "up.after_escape",
        )
        nodes = (
            get_level_counts(level)
            .withColumn("suffix", expr(suffix_expr(level)))
            .join(lower_order, "suffix")
            .withColumns(
                context_stats
                | {"excluded": expr("sum(if(n > 0, up.n, 0))").over(context_window)}
            )
            .withColumn("after_escape", expr(f"if(n = 0, {backoff_log_prob}, NULL)"))
        )
    log_prob_expr = _log_probability(escape, "n", "total", "kinds", "after_escape")
    return nodes.selectExpr("gram", f"{log_prob_expr} AS log_prob")


def _log_probability(
    method: str, n: str, total: str, n_distinct: str, after_escape: str
) -> str:
    """Build the SQL for a byte's log probability. An empty context incurs no escape penalty."""
    seen_prob, escape_prob = (
        template.format(n=n, t=total, d=n_distinct)
        for template in ESCAPE_METHODS[method]
    )
    return (
        f"CASE WHEN {total} = 0 THEN {after_escape} WHEN {n} > 0 THEN log10({seen_prob})"
        f" ELSE log10({escape_prob}) + {after_escape} END"
    )
