"""Format preference pairs as a shared prompt and two loss-masked completions, using only column expressions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.columns import let, prefix_scan, sanitize_text

TURNS_TYPE = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``opening``, role, ``after_role``, text, ``closing``, ``separator``.

    The loss covers the text and ``closing`` of each ``trained_role`` turn. Defaults to ChatML.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"

    def header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.opening), turn.role, F.lit(self.after_role))

    def rendered(self, turns: Column) -> Column:
        """Render each turn as a string."""
        suffix = F.lit(self.closing + self.separator)
        return F.transform(
            turns, lambda turn: F.concat(self.header(turn), turn.text, suffix)
        )

    def loss_spans(self, turns: Column) -> Column:
        """Return the ``(start, end)`` code point offsets of the rendered text covered by the loss; ends are exclusive."""

        def build_span(turn: Column, rendered_end: Column) -> Column:
            end = rendered_end - len(self.separator)
            start = end - len(self.closing) - F.length(turn.text)
            return F.when(
                turn.role == self.trained_role,
                F.struct(start.alias("start"), end.alias("end")),
            )

        end_offsets = prefix_scan(
            F.transform(self.rendered(turns), lambda turn: F.length(turn))
        )
        return F.filter(
            F.zip_with(turns, end_offsets, build_span), lambda span: span.isNotNull()
        )


def collect_turns(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Aggregate ``(id, turn, role, text)`` rows into ``(id, turns)``, ordered by ``turn``.

    Duplicate rows are removed. Ties on ``turn`` are broken by role and text, and null turn numbers sort
    last. Rows with a null id are dropped. Each conversation becomes a single row, so like a document it
    must fit in a task's memory. Empty input returns no rows, and other columns are ignored regardless
    of their names.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        "role",
        sanitize_text("text").alias("text"),
    )
    sorted_turns = F.array_sort(F.collect_set(turn))
    conversation = F.transform(sorted_turns, lambda x: F.struct(x.role, x.text)).cast(
        TURNS_TYPE
    )
    return (
        turns.where(F.col(id_col).isNotNull())
        .groupBy(id_col)
        .agg(conversation.alias("turns"))
    )


def format_preferences(
    pairs: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    id_col: str = "pair_id",
    chosen_col: str = "chosen",
    rejected_col: str = "rejected",
) -> DataFrame:
    """Split two conversations, arrays of ``(role, text)``, after their longest common prefix of turns.

    Each input row, including duplicates, produces ``(id, prompt_turns, prompt, chosen, chosen_mask, rejected,
    rejected_mask, status)``. Concatenating the prompt and a completion gives the full conversation, and each
    mask lists the spans of its completion that contribute to the loss. Masks are computed from lengths, so
    template markers inside a text cannot shift them.

    ``status`` is ``identical`` if the conversations are equal, ``no_answer`` if a completion has nothing
    to train on, ``no_prompt`` if the common prefix is empty, and ``ok`` otherwise. Null conversations and
    texts are treated as empty, null turns are skipped, and null roles become ``template.unknown_role``.
    Nothing is truncated. Empty input returns no rows, and other columns are ignored.
    """

    def clean_turns(column: str) -> Column:
        def fill_nulls(turn: Column) -> Column:
            role = F.coalesce(turn.role, F.lit(template.unknown_role))
            text = F.coalesce(turn.text, F.lit(""))
            return F.struct(role.alias("role"), text.alias("text"))

        turns = F.transform(F.filter(column, lambda turn: turn.isNotNull()), fill_nulls)
        return F.coalesce(turns, F.array().cast(TURNS_TYPE))

    cleaned = pairs.select(
        F.col(id_col).alias("id"),
        clean_turns(chosen_col).alias("a"),
        clean_turns(rejected_col).alias("b"),
    )
    turn_matches = F.concat(
        F.zip_with("a", "b", lambda a, b: a.eqNullSafe(b)), F.array(F.lit(False))
    )
    with_prefix = cleaned.withColumn(
        "shared", (F.array_position(turn_matches, False) - 1).cast("int")
    )

    def build_completion(column: str) -> Column:
        def render_with_mask(turns: Column) -> Column:
            text = F.array_join(template.rendered(turns), "")
            return F.struct(
                text.alias("text"), template.loss_spans(turns).alias("mask")
            )

        return let(
            F.slice(column, F.col("shared") + 1, F.size(column)), render_with_mask
        )

    prompt = F.array_join(template.rendered(F.slice("a", 1, F.col("shared"))), "")
    formatted = with_prefix.select(
        "id",
        "shared",
        prompt.alias("prompt"),
        build_completion("a").alias("a"),
        build_completion("b").alias("b"),
    )
    status = (
        F.when((F.col("a.text") == "") & (F.col("b.text") == ""), "identical")
        .when((F.size("a.mask") == 0) | (F.size("b.mask") == 0), "no_answer")
        .when(F.col("shared") == 0, "no_prompt")
        .otherwise("ok")
    )
    return formatted.select(
        F.col("id").alias(id_col),
        F.col("shared").alias("prompt_turns"),
        "prompt",
        F.col("a.text").alias("chosen"),
        F.col("a.mask").alias("chosen_mask"),
        F.col("b.text").alias("rejected"),
        F.col("b.mask").alias("rejected_mask"),
        status.alias("status"),
    )
