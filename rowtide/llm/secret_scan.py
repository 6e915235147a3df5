"""Scan texts for credentials using a trigram index.

Each rule's regex is converted to a Boolean trigram query. Spark intersects the posting lists, and
the regex runs only on the resulting candidate documents. A rule with no required trigrams, such as
a plain sequence of hexadecimal digits, runs on every document.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame

from rowtide.llm.tasks import map_text_chunks
from rowtide.llm.trigram_index import find_candidates, build_trigram_index
from rowtide.llm.trigram_queries import build_trigram_query

_FINDING_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "secret_start": pa.int64(),
    }
)
_FINDINGS_SCHEMA = "array<struct<kind string, start long, end long, secret_start long>>"


@dataclass(frozen=True)
class SecretRule:
    """A secret detection regex in ``re`` syntax, with ASCII character classes and case folding.

    Matches are leftmost and non-overlapping. Matches whose ``secret_group`` is shorter than
    ``min_length`` characters are then dropped.
    """

    kind: str
    pattern: str
    min_length: int = 1
    secret_group: int = 0

    @cached_property
    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII)

    def findings(self, text: str) -> Iterator[tuple[str, int, int, int]]:
        for match in self.compiled.finditer(text):
            start, end = match.span(self.secret_group)
            if end - start >= self.min_length:
                yield self.kind, match.start(), match.end(), start


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=8,
        secret_group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# The published formats of common keys and tokens.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule("github_token", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]{1,128}:([^\s/@]{3,128})@", secret_group=1),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = (*BASE_RULES, *FORMAT_RULES)
) -> DataFrame:
    """Build a trigram index over the full texts and search it for secrets; see ``search_index``."""
    return search_index(build_trigram_index(docs), rules)


def search_index(index: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return ``doc_id`` and ``findings`` for each indexed row, including duplicates and null ids.

    A finding contains the rule's ``kind``, the ``start`` and ``end`` of the full match, and
    ``secret_start``, where the secret itself begins. All are zero-based code point offsets into the
    text, and ``end`` is exclusive. Findings are sorted by start, then by rule order; findings from
    different rules may overlap. Null, empty and clean texts have no findings, and empty input
    returns no rows.
    """

    def verify_candidates(chunk: pa.RecordBatch) -> dict[str, pa.Array]:
        findings = [
            sorted(
                (
                    finding
                    for rule in compress(rules, rule_mask)
                    for finding in rule.findings(text)
                ),
                key=lambda finding: finding[1],
            )
            for text, rule_mask in zip(
                chunk["text"].to_pylist(), chunk["may_match"].to_pylist()
            )
        ]
        return {
            "doc_id": chunk["doc_id"],
            "findings": pa.array(findings, pa.list_(_FINDING_ARROW_TYPE)),
        }

    queries = [build_trigram_query(rule.compiled) for rule in rules]
    return map_text_chunks(
        find_candidates(index, queries),
        verify_candidates,
        f"doc_id long, findings {_FINDINGS_SCHEMA}",
    )
