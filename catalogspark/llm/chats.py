"""Turn chat records of any known layout into one template that marks turns and what to learn from."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogspark.llm.texts import row_and

OPEN, BREAK, CLOSE = "<|im_start|>", "\n", "<|im_end|>\n"
LEARNT = "assistant"
#: Other names of the roles.
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant", "chatgpt": "assistant"}

#: Known layouts by their field paths.  A turn is (role or path of the role, paths of the text parts); ``each`` names the
#: list that holds the turns, if there is one.
LAYOUTS = [
    {"fields": ["role", "text"], "turns": [("$role", ["text"])]},
    {"fields": ["content", "role"], "turns": [("$role", ["content"])]},
    {"fields": ["messages[].content", "messages[].role"], "each": "messages", "turns": [("$role", ["content"])]},
    {"fields": ["conversations[].from", "conversations[].value"], "each": "conversations", "roles": ROLES, "turns": [("$from", ["value"])]},
    {"fields": ["completion", "prompt"], "turns": [("user", ["prompt"]), ("assistant", ["completion"])]},
    {"fields": ["prompt", "response"], "turns": [("user", ["prompt"]), ("assistant", ["response"])]},
    {"fields": ["instruction", "output"], "turns": [("user", ["instruction"]), ("assistant", ["output"])]},
    {"fields": ["input", "instruction", "output"], "turns": [("user", ["instruction", "input"]), ("assistant", ["output"])]},
    {"fields": ["prompt", "response", "system"], "turns": [("system", ["system"]), ("user", ["prompt"]), ("assistant", ["response"])]},
]


def field_paths(value, path: str = "") -> set[str]:
    """The paths of all plain fields of a nested record; list places count as one."""
    if isinstance(value, dict):
        return set().union(*(field_paths(v, f"{path}.{k}" if path else k) for k, v in value.items()))
    if isinstance(value, list) and value:
        return set().union(*(field_paths(v, path + "[]") for v in value))
    return {path}


def fingerprint(paths) -> str:
    """A short name of a layout: the digest of its sorted field paths."""
    return hashlib.blake2b("\n".join(sorted(paths)).encode(errors="surrogatepass"), digest_size=8).hexdigest()


BY_FINGERPRINT = {fingerprint(x["fields"]): x for x in LAYOUTS}


def canonical_turns(record) -> tuple[str, list[tuple[str, str]] | None]:
    """(fingerprint, (role, text) of each turn) of a record; None for an unknown layout."""
    name = fingerprint(field_paths(record))
    layout = BY_FINGERPRINT.get(name)
    if layout is None:
        return name, None
    turns = []
    for item in record[layout["each"]] if "each" in layout else [record]:
        for role, parts in layout["turns"]:
            role = item[role[1:]] if role[0] == "$" else role
            text = "\n".join(str(item[p]) for p in parts if item[p] not in (None, ""))
            turns.append((layout.get("roles", {}).get(role, role) if role is not None else "", text))
    return name, turns


def escape(text: str) -> str:
    """Put a backslash into everything that could be read as a control string."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    return escape(role).replace("\n", "<|n|>")


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """(template text of a turn, start and end of what to learn in it, both 0 if nothing)."""
    head = OPEN + escape_role(role) + BREAK
    body = escape(text)
    learnt = (len(head), len(head) + len(body)) if role == LEARNT else (0, 0)
    return head + body + CLOSE, *learnt


def read_turn(formatted: str) -> tuple[str, str]:
    """(role, text) of one turn as it was before formatting."""
    head, _, body = formatted.removeprefix(OPEN).partition(BREAK)
    return unescape(head.replace("<|n|>", "\n")), unescape(body.removesuffix(CLOSE))


FORMATTED = [("layout", pa.string()), ("place", pa.int32()), ("role", pa.string()), ("formatted", pa.string()),
             ("learn_start", pa.int32()), ("learn_end", pa.int32())]


def _formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row, out = [], []
        for i, record in enumerate(batch.column("record")):
            try:
                name, turns = canonical_turns(json.loads(record.as_py() or "null"))
            except ValueError:
                name, turns = "broken", None
            for place, (role, text) in enumerate(turns or []):
                row.append(i), out.append((name, place, role, *format_turn(role, text)))
            if turns is None:
                row.append(i), out.append((name, None, None, None, None, None))
        columns = list(zip(*out)) or [()] * len(FORMATTED)
        yield pa.RecordBatch.from_arrays([batch.column("row").take(pa.array(row, pa.int64())), *(pa.array(c, t) for c, (_, t) in zip(columns, FORMATTED))],
                                         ["row", *(n for n, _ in FORMATTED)])


def format_chats(records: DataFrame) -> DataFrame:
    """Bring chat records of different layouts into one template, a row for each turn.

    The nested field paths of a record make its fingerprint, which picks a
    declared mapping to turns: message lists, prompt and answer, instruction with
    input and output, or one turn in each record.  A turn becomes
    ``<|im_start|>role``, a line break, the text and ``<|im_end|>``; the turns of a
    conversation follow each other without anything between.  A backslash keeps
    control strings inside texts from being read as such, and reading takes it out
    again.  The texts of assistants are marked as what to learn.

    A record of an unknown layout or broken JSON gives one row with its fingerprint
    (or ``broken``) and no text.  A NULL text or role is empty.  Repeated records are
    all formatted.

    :param records: ``record`` (JSON) and any others.
    :return: ``row`` (a struct of the other columns), ``layout``, ``place`` of the turn in its record,
        ``role``, ``formatted``, ``learn_start``, ``learn_end`` (code points in ``formatted``).
    """
    kept = [F.col(f"`{c}`") for c in records.columns if c != "record"]
    return (records.select(F.struct(*kept).alias("row"), "record").mapInArrow(
        _formatted, row_and(records.select(*kept).schema, "layout string, place int, role string, formatted string, "
                    "learn_start int, learn_end int")))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read turns back in order; only the open conversation's running digests are held."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    conv, started, done = None, False, []
    turns = loss = sizes = None

    def close():
        done.append((conv, sizes[0], turns.hexdigest(), sizes[1], loss.hexdigest(), sizes[2]))

    for batch in batches:
        for key, formatted, start, end in zip(*(batch.column(k).to_pylist() for k in ("conv_id", "formatted", "learn_start", "learn_end"))):
            if not started or key != conv:
                if started:
                    close()
                conv, started, turns, loss, sizes = key, True, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
            role, text = read_turn(formatted)
            learnt = unescape(formatted[start:end])
            turns.update(f"{role}\n{text}\n".encode(errors="surrogatepass"))
            loss.update(learnt.encode(errors="surrogatepass"))
            sizes = [sizes[0] + 1, sizes[1] + len(learnt), sizes[2] + len(formatted)]
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip(names, x)) for x in done], DIGESTS)
            done = []
    if started:
        close()
        yield pa.RecordBatch.from_pylist([dict(zip(names, x)) for x in done], DIGESTS)


DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                     ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and read them back: what each holds, and what a model would learn from it.

    Turns are ordered by ``turn``, NULL first, then by role and text.  They stream
    through a task in that order, so a conversation may be of any length.  Rows with a
    NULL ``conv_id`` are one conversation.

    :param conversations: ``conv_id`` (integer), ``turn``, ``role``, ``text``; a row for each turn.
    :return: ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line break, text, line break for each turn),
        ``loss_chars`` and ``loss_sha256`` of all learnt text, ``formatted_chars``.
    """
    record = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in ("role", "text")]), {"ignoreNullFields": "false"})
    turns = format_chats(conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.col("role").alias("first"),
                                              F.col("text").alias("then"), record.alias("record")))
    return (turns.select("row.conv_id", "row.turn", "row.first", "row.then", "formatted", "learn_start", "learn_end")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "first", "then")
            .select("conv_id", "formatted", "learn_start", "learn_end")
            .mapInArrow(_digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
