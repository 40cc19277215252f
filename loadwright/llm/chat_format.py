r"""Rendering conversations for training, reversibly.

A turn is written as ``### Role: text </turn>`` and a newline. Texts may hold the same
control strings; there they are escaped by a backslash. The renderer proves its output:
it parses the rendered text, compares the turns with the source, and escapes more (first
nothing, then control strings, then every backslash and marker character) until they are
identical. The first line of each conversation names the escaping used.

Conversations are cut into segments of at most ``SEGMENT_TURNS`` turns, so that no task holds
a conversation of any length; segments in order make up the conversation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "### ", " </turn>\n"
LEVELS = ("plain", "controls", "all")
CONTROL = re.compile(r"\\|### |</turn>")
ANY = re.compile(r"[\\#<>/:\n]")


def escaped(text: str, level: str) -> str:
    if level == "plain":
        return text
    # A control string gets a backslash after its first character, so it no longer is one.
    if level == "controls":
        return CONTROL.sub(lambda m: "\\\\" if m[0] == "\\" else m[0][0] + "\\" + m[0][1:], text)
    return ANY.sub(lambda m: f"\\x{ord(m[0]):02x}", text)


def unescaped(text: str, level: str) -> str:
    if level == "plain":
        return text
    if level == "controls":
        return re.sub(r"\\(\\?)", lambda m: m[1], text)
    return re.sub(r"\\x(..)", lambda m: chr(int(m[1], 16)), text)


def rendered(turns: list[tuple[str, str]], level: str) -> tuple[str, list[tuple[int, int]]]:
    """The text, and the spans of the assistant's words in it (the loss mask)."""
    out, mask, at = [f"format: {level}\n"], [], len(f"format: {level}\n")
    for role, text in turns:
        head, body = f"{START}{escaped(role, 'all')}: ", escaped(text, level)
        if role == "assistant":
            mask.append((at + len(head), at + len(head) + len(body)))
        out += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(out), mask


def parsed(text: str) -> list[tuple[str, str]] | None:
    """The turns of a rendered text, by a deterministic grammar; None if it doesn't fit."""
    first, _, rest = text.partition("\n")
    level, turns, at = first.removeprefix("format: "), [], 0
    if level not in LEVELS:
        return None
    while at < len(rest):
        colon, end = rest.find(": ", at), rest.find(END, at)
        if not rest.startswith(START, at) or colon < 0 or end < colon + 2:
            return None
        if any(c in rest[colon + 2 : end] for c in (START, END.strip())):
            return None  # a control string inside a text
        turns.append((unescaped(rest[at + len(START) : colon], "all"), unescaped(rest[colon + 2 : end], level)))
        at = end + len(END)
    return turns


def formatted(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Render with the least escaping that reads back identically."""
    for level in LEVELS:
        text, mask = rendered(turns, level)
        if parsed(text) == turns:
            return text, mask
    raise ValueError("turns can't be rendered")


def with_text_ids(rows: DataFrame) -> DataFrame:
    """Pass ids to pandas as text: beside a null it would read numbers as floats and round them."""
    return rows.withColumn("conv_id", F.col("conv_id").cast("string"))


def with_number_ids(rows: DataFrame) -> DataFrame:
    return rows.withColumn("conv_id", F.col("conv_id").cast("long"))


def formatted_conversations(rows: DataFrame, segment_turns: int = 1000, segment_chars: int = 1 << 20) -> DataFrame:
    """Render the rows ``conv_id, turn, role, text``.

    Returns one row for each segment: ``conv_id``, ``segment``, ``turns``, ``formatted`` and
    ``mask`` (start and end of the assistant's texts, in code points). Null roles and texts are
    empty. Turns are sorted by number, null first, then role and text, so equal turns keep a
    defined order; repeated rows stay repeated.
    """
    kept = rows.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    ordered = with_text_ids(kept.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out: list[tuple] = []
        conv, segment, turns, chars = None, 0, [], 0

        def close() -> None:
            text, mask = formatted(turns)
            out.append((conv, segment, len(turns), text, [list(m) for m in mask]))

        def frame() -> pd.DataFrame:
            made = pd.DataFrame(out, columns=["conv_id", "segment", "turns", "formatted", "mask"])
            out.clear()
            return made

        for batch in batches:
            for c, role, text in zip(batch["conv_id"], batch["role"], batch["text"]):
                if turns and (c != conv or len(turns) >= segment_turns or chars >= segment_chars):
                    close()
                    segment = segment + 1 if c == conv else 0
                    turns, chars = [], 0
                conv = c
                turns.append((role, text))
                chars += len(text)
            yield frame()
        if turns:
            close()
        yield frame()

    return with_number_ids(ordered.mapInPandas(render, "conv_id string, segment int, turns long, formatted string, mask array<array<int>>"))


def digests(segments: DataFrame) -> DataFrame:
    """For each conversation, what its rendered text holds when read back.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, newline, text, newline of every
    turn), ``loss_chars`` and ``loss_sha256`` (the texts under the mask, unescaped), and
    ``formatted_chars``. Segments are read in order, one at a time.
    """
    ordered = with_text_ids(segments.repartition("conv_id").sortWithinPartitions("conv_id", "segment"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import hashlib

        state: list = []
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

        def result() -> tuple:
            conv, n, turns, loss, under, chars = state
            return conv, n, turns.hexdigest(), loss, under.hexdigest(), chars

        for batch in batches:
            out = []
            for conv, segment, text, mask in zip(batch["conv_id"], batch["segment"], batch["formatted"], batch["mask"]):
                if segment == 0:
                    if state:
                        out.append(result())
                    state[:] = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                level = text.partition("\n")[0].removeprefix("format: ")
                for role, said in parsed(text):
                    state[1] += 1
                    state[2].update(f"{role}\n{said}\n".encode())
                for start, end in mask:
                    said = unescaped(text[start:end], level)
                    state[3] += len(said)
                    state[4].update(said.encode())
                state[5] += len(text)
            yield pd.DataFrame(out, columns=names)
        if state:
            yield pd.DataFrame([result()], columns=names)

    return with_number_ids(ordered.mapInPandas(read, "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
