"""Format conversations as training texts with a compiled template, and read them back."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adresko.llm.chat_template import Escape, compile_template, read_turns

BEGIN, MIDDLE, END = "### ", " ###\n", "</turn>\n"
CONTROLS = ("###", "</turn>")
TEMPLATE = (
    "{% for turn in turns %}### {{ turn.role }} ###\n"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text }}{% endgeneration %}{% else %}{{ turn.text }}{% endif %}"
    "</turn>\n{% endfor %}"
)


def format_conversations(messages: DataFrame, template: str = TEMPLATE, controls: tuple[str, ...] = CONTROLS) -> DataFrame:
    """One row for each conversation: conv_id, formatted text and ``trained`` spans.

    ``messages`` has conv_id, turn, role and text. Turns follow in order of turn, a null
    turn first, then of role and text; repeated rows are turns of their own. A null role or
    text is empty, and a null conv_id is a conversation. Spans count code points, end
    exclusive. A conversation becomes one text, so it has to fit into one row. An empty
    table gives no rows. Other columns are not read.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    conversations = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    key = conversations.schema["conv_id"].dataType.simpleString()

    def render(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        run = compile_template(template, Escape(controls))
        for frame in frames:
            done = [run([{"role": t["role"], "text": t["text"]} for t in turns]) for turns in frame["turns"]]
            yield pd.DataFrame(
                {
                    "conv_id": frame["conv_id"],
                    "formatted": [text for text, _ in done],
                    "trained": [[{"start": a, "end": b} for a, b in spans] for _, spans in done],
                }
            )

    return conversations.mapInPandas(render, f"conv_id {key}, formatted string, trained array<struct<start:long,end:long>>")


def conversation_summary(formatted: DataFrame) -> DataFrame:
    """What the formatted texts hold, read back from them alone.

    Turns and their number come from the template's marks, and the trained text from the
    spans; both unescaped. Lengths are in code points.
    """
    key = formatted.schema["conv_id"].dataType.simpleString()

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        escape = Escape(CONTROLS)
        for frame in frames:
            rows = []
            for conv_id, text, spans in frame[["conv_id", "formatted", "trained"]].itertuples(index=False):
                turns = list(read_turns(text, BEGIN, MIDDLE, END, escape))
                trained = "".join(escape.unescape(text[s["start"] : s["end"]]) for s in spans)
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                digests = (hashlib.sha256(x.encode("utf-8", "surrogatepass")).hexdigest() for x in (said, trained))
                rows.append((conv_id, len(turns), next(digests), len(trained), next(digests), len(text)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.mapInPandas(
        read, f"conv_id {key}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
