"""Training examples from conversations: one for every assistant turn, with all turns before it as context.

A turn is written as <s>[INST]role[/INST]text</s>. Texts and roles may hold
these control strings themselves. Those get a backslash after their first
character, one more than any there already, so none survives in the output
and reading back restores the text. Only the reply that an example ends with
is trainable. The context repeats in every example, which makes the output
grow with the square of a conversation's turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TURN = r"(?s)<s>\[INST\](.*?)\[/INST\](.*?)</s>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"(<\\*(?=/?s>)|\[\\*(?=/?INST\]))", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(<\\*)\\(?=/?s>)|(\[\\*)\\(?=/?INST\])", "$1$2")


def training_examples(turns: DataFrame) -> DataFrame:
    """conv_id, example, text, loss_start and loss_end.

    Characters loss_start (from 0) up to loss_end of `text` are trainable.
    Turns after the last assistant turn make a last example without a
    trainable part, where both are 0. Null roles and texts count as empty;
    turns with one number are ordered by role and text.
    """
    pieces = F.transform("turns", lambda t: F.concat(F.lit("<s>[INST]"), t.role, F.lit("[/INST]"), t.text, F.lit("</s>")))
    escaped = [escape(F.coalesce(c, F.lit(""))).alias(c) for c in ("role", "text")]
    last = F.col("turns")[F.col("example") - 1]
    reply = last.role == "assistant"
    return (turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", *escaped))).alias("turns"))
            .withColumn("pieces", pieces)
            .withColumn("example", F.explode(F.expr(
                "filter(sequence(1, size(turns)), i -> i = size(turns) OR turns[i - 1].role = 'assistant')")))
            .select("conv_id", "example", F.array_join(F.slice("pieces", F.lit(1), F.col("example")), "").alias("text"),
                    reply.alias("reply"), F.length(last.text).alias("size"))
            .select("conv_id", "example", "text",
                    F.when(F.col("reply"), F.length("text") - 4 - F.col("size")).otherwise(0).alias("loss_start"),
                    F.when(F.col("reply"), F.length("text") - 4).otherwise(0).alias("loss_end")))


def example_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their text.

    conv_id, n_turns, turns_sha256 (role and text of each turn, a line feed
    after either), loss_chars and loss_sha256 (all trainable text in order)
    and formatted_chars, the length of all examples.
    """
    roles, texts = (F.transform(F.regexp_extract_all("whole", F.lit(_TURN), F.lit(k)), unescape) for k in (1, 2))
    written = F.zip_with("roles", "texts", lambda role, text: F.concat(role, F.lit("\n"), text, F.lit("\n")))
    trained = unescape(F.expr("substring(text, loss_start + 1, loss_end - loss_start)"))
    return (examples.groupBy("conv_id").agg(
                F.max_by("text", "example").alias("whole"), F.sum(F.length("text")).alias("formatted_chars"),
                F.array_sort(F.collect_list(F.struct("example", trained.alias("text")))).alias("loss"))
            .select("conv_id", roles.alias("roles"), texts.alias("texts"), F.array_join("loss.text", "").alias("loss"),
                    "formatted_chars")
            .select("conv_id", F.size("roles").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(written, "").cast("binary"), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"),
                    F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"), "formatted_chars"))
