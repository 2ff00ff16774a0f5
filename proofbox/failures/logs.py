"""Task logs: reassembling the archive, finding a try's log, and spotting recurring messages."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proofbox.functions.log_text import count_line_ends, last_lines, message_signature
from proofbox.operators.dedupe import limit_per_key
from proofbox.operators.frames import fits_broadcast, reusable
from proofbox.operators.joins import lookup_join

TASK_ATTEMPT_KEY = ("dag_id", "run_id", "task_id", "try_number")

# How much of a log a diagnosis reads, and what it reads when there is none.
TAIL_LINES = 300
NO_LOG_TEXT = "(no log found)"

# How the archive names a try's stream. Each ":" of the run id is written as "_".
STREAM_NAME_FORMAT = "dag_id=%s/run_id=%s/task_id=%s/attempt=%d.log"

# A passage spans 2**4 line numbers.
LOG_CHUNK_BITS = 4


def stream_name() -> Column:
    """The name of a try's stream in the archive."""
    run = F.translate("run_id", ":", "_")
    return F.format_string(STREAM_NAME_FORMAT, "dag_id", run, "task_id", "try_number")


def _chunk_log_lines(lines: DataFrame) -> DataFrame:
    """Each stream's messages, without repeats, joined into passages of a few line numbers each.

    A long stream's passages spread over all tasks, and later steps sort far fewer rows.
    """
    messages = F.sort_array(F.collect_set(F.struct("line_no", "message")))["message"]
    return lines.groupBy(
        "stream_name", F.shiftright("line_no", LOG_CHUNK_BITS).alias("place")
    ).agg(F.array_join(messages, "\n").alias("passage"))


def get_log_tails(lines: DataFrame, n: int = TAIL_LINES) -> DataFrame:
    """Each archived stream's last ``n`` lines, as ``log_text``.

    Every passage but the last holds at least one line, so the last ``n + 1`` always suffice, and
    no task sees a long stream whole.
    """
    passages = F.sort_array(F.collect_list(F.struct("place", "passage")))["passage"]
    return (
        limit_per_key(
            _chunk_log_lines(lines), ["stream_name"], [F.desc("place")], n + 1
        )
        .groupBy("stream_name")
        .agg(last_lines(F.array_join(passages, "\n"), n).alias("log_text"))
    )


def tail_logs(lines: DataFrame, n: int = TAIL_LINES) -> DataFrame:
    """Each archived stream's ``total_lines``, and its last ``n`` lines as ``log_text``.

    A log is its messages in order with line feeds between. Repeated rows count once.
    """
    passage = F.col("passage")
    # Counting a line feed after every passage is one too many if the last line is already closed.
    line_ends = F.sum(count_line_ends(F.concat(passage, F.lit("\n"))))
    surplus = F.max_by(((passage == "") | passage.endswith("\n")).cast("int"), "place")
    totals = (
        _chunk_log_lines(lines)
        .groupBy("stream_name")
        .agg((line_ends - surplus).alias("total_lines"))
    )
    return totals.join(get_log_tails(lines, n), "stream_name")


def _get_archive_fallback(
    tries: DataFrame, usable: DataFrame, archive: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The tries without a usable copy, each with its ``stream_name``; and those streams' lines."""
    remaining = tries.join(
        usable.select(*TASK_ATTEMPT_KEY).distinct(), list(TASK_ATTEMPT_KEY), "left_anti"
    )
    wanted = reusable(remaining.withColumn("stream_name", stream_name()))
    return wanted, lookup_join(
        archive, wanted.select("stream_name"), ["stream_name"], "left_semi"
    )


def attach_logs(
    failures: DataFrame,
    primary: DataFrame,
    archive: DataFrame,
    n: int = TAIL_LINES,
    digest: Callable[[DataFrame], DataFrame] = lambda logs: logs,
) -> DataFrame:
    """Each distinct try among ``failures``, with its ``log_source`` and its last ``n`` lines.

    The scheduler's copy is used unless it is missing or empty. Only the remaining tries' streams
    are reassembled from the archive.

    ``digest`` may replace ``log_text``, row by row, with what the caller reads from it. It runs
    where the scheduler's copies are scanned, so that their text is never shuffled.
    """
    key = list(TASK_ATTEMPT_KEY)
    tries = reusable(failures.select(*key).distinct())
    usable = primary.filter(F.col("content") != "")

    def read_once(copies: DataFrame) -> DataFrame:
        tails = copies.select(
            *key,
            F.lit("primary").alias("log_source"),
            last_lines("content", n).alias("log_text"),
        )
        return digest(tails).dropDuplicates(key)

    # A few tries, as in a micro-batch, pick out their logs during the scan. Many need a shuffle,
    # so there the logs are cut down first.
    if fits_broadcast(tries):
        from_primary = read_once(usable.join(tries, key, "left_semi"))
    else:
        from_primary = read_once(usable).join(tries, key, "left_semi")

    wanted, lines = _get_archive_fallback(tries, usable, archive)
    from_archive = wanted.join(get_log_tails(lines, n), "stream_name", "left").select(
        *key,
        F.when(F.isnull("log_text"), "none").otherwise("archive").alias("log_source"),
        F.coalesce("log_text", F.lit(NO_LOG_TEXT)).alias("log_text"),
    )
    return from_primary.unionByName(digest(from_archive))


def get_full_logs(
    failures: DataFrame, primary: DataFrame, archive: DataFrame
) -> DataFrame:
    """All of each distinct try's log, from the source that :func:`attach_logs` takes, in pieces.

    A ``log_text`` is the scheduler's copy or one archived message, so no stream is reassembled.
    The pieces are in no order and may repeat.
    """
    tries = reusable(failures.select(*TASK_ATTEMPT_KEY).distinct())
    usable = primary.filter(F.col("content") != "")
    wanted, lines = _get_archive_fallback(tries, usable, archive)
    copies = lookup_join(usable, tries, TASK_ATTEMPT_KEY, "left_semi").select(
        *TASK_ATTEMPT_KEY, "content"
    )
    messages = lookup_join(archive, wanted, ["stream_name"], "inner").select(
        *TASK_ATTEMPT_KEY, "message"
    )
    lost = wanted.join(
        lines.select("stream_name").distinct(), "stream_name", "left_anti"
    )
    pieces = copies.union(messages).union(
        lost.select(*TASK_ATTEMPT_KEY, F.lit(NO_LOG_TEXT))
    )
    return pieces.toDF(*TASK_ATTEMPT_KEY, "log_text")


def log_signatures(lines: DataFrame) -> DataFrame:
    """The archive's recurring messages: how often and in how many streams, and where first."""
    first = F.min(F.struct("stream_name", "first_line_no"))
    return (
        lines.groupBy(message_signature("message").alias("signature"), "stream_name")
        .agg(
            F.count_distinct("line_no").alias("messages"),
            F.min("line_no").alias("first_line_no"),
        )
        .groupBy("signature")
        .agg(
            F.sum("messages").alias("message_count"),
            F.count("*").alias("stream_count"),
            first["stream_name"].alias("example_stream"),
            first["first_line_no"].alias("example_line_no"),
        )
    )
