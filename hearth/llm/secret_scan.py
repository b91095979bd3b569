"""Finding and masking secrets in texts.

Each batch of texts gets an inverted index of the trigrams that the rules
name. A rule's trigram query gives its candidates, and only those are
searched with the rule itself. Rules that need no particular trigram look
at every text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hearth.llm.shared import giving_back, with_package
from hearth.llm.trigrams import TrigramIndex, compile_rule


@dataclass(frozen=True)
class SecretRule:
    """Leftmost matches that don't overlap, of which those count whose
    ``group`` has at least ``least`` characters."""

    kind: str
    regex: str
    group: int = 0
    least: int = 0
    ignore_case: bool = False


BASE_RULES = (
    SecretRule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               group=2, least=6, ignore_case=True),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=20),
    SecretRule("hex", r"[0-9a-f]+", least=24),
)

MORE_RULES = (
    SecretRule("private_key", r"-----BEGIN (?:RSA |EC |OPENSSH |DSA )?PRIVATE KEY-----"),
    SecretRule("hosting_token", r"gh[pousr]_[A-Za-z0-9]{36}"),
    SecretRule("chat_token", r"xox[baprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    SecretRule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("login_url", r"[a-z]{3,10}://[^\s:/@]{1,64}:[^\s:/@]{3,64}@", ignore_case=True),
)

SPANS = "array<struct<kind: string, start: int, end: int>>"


def _found(rule: SecretRule, pattern, text: str) -> list[tuple[int, int]]:
    return [m.span() for m in pattern.finditer(text) if len(m.group(rule.group)) >= rule.least]


def find_secrets(df: DataFrame, rules: Sequence[SecretRule] = BASE_RULES + MORE_RULES,
                 text: str = "text") -> DataFrame:
    """Adds ``spans``: kind, start and end in code points of every secret,
    by start and then in the order of ``rules``. No text has no spans.

    A column named ``spans`` is replaced; all others are kept.
    """
    with_package(df.sparkSession)
    df = df.drop("spans")
    rules = tuple(rules)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A run of hexadecimal digits is long enough where this many stand together.
        compiled = [compile_rule(_at_least(r), r.ignore_case) for r in rules]
        wanted = np.array(sorted({t for _, query in compiled for clause in query for ts in clause for t in ts}), int)
        for batch in batches:
            column = pc.fill_null(batch.column(batch.schema.get_field_index(text)), "").cast(pa.string())
            index = TrigramIndex(column, wanted)
            spans: list[list[tuple[int, int, int]]] = [[] for _ in range(len(column))]
            for order, (rule, (pattern, query)) in enumerate(zip(rules, compiled)):
                for i in index.candidates(query).tolist():
                    spans[i] += [(start, order, end) for start, end in _found(rule, pattern, column[i].as_py())]
            kind = pa.array([[{"kind": rules[o].kind, "start": s, "end": e} for s, o, e in sorted(x)] for x in spans],
                            pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))
            yield pa.RecordBatch.from_arrays([*batch.columns, kind], names=[*batch.schema.names, "spans"])

    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    return df.mapInArrow(giving_back(scan), f"{names}, spans {SPANS}")


def _at_least(rule: SecretRule) -> str:
    """A rule that is one repeated class finds whole runs; short ones need not be looked at."""
    if rule.regex.endswith("]+") and rule.regex.count("[") == 1 and rule.regex.startswith("[") and not rule.group:
        return rule.regex[:-1] + f"{{{max(rule.least, 1)},}}"
    return rule.regex


def mask_secrets(df: DataFrame, rules: Sequence[SecretRule] = BASE_RULES + MORE_RULES,
                 text: str = "text", mask: str = "<secret>") -> DataFrame:
    """Puts ``mask`` in place of every secret in ``text``; rows and other columns stay."""
    columns = df.columns

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text)
            spans = batch.column(batch.schema.get_field_index("spans"))
            texts = batch.column(at).to_pylist()
            for i in np.flatnonzero(pc.list_value_length(spans).to_numpy(zero_copy_only=False)).tolist():
                parts, end = [], 0
                for s in spans[i].as_py():
                    if s["start"] >= end:
                        parts += [texts[i][end:s["start"]], mask]
                    end = max(end, s["end"])
                texts[i] = "".join(parts) + texts[i][end:]
            kept = {name: batch.column(k) for k, name in enumerate(batch.schema.names) if name != "spans"}
            kept[text] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(list(kept.values()), names=list(kept))

    return find_secrets(df, rules, text).mapInArrow(giving_back(masked), df.drop("spans").schema).select(
        *[c for c in columns if c != "spans"])
