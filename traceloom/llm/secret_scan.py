"""Detect credentials in text with fixed rules, plus a character-level network for what they miss.

High-recall patterns generate candidates, and the network scores each full candidate with its
surrounding context. Scores are calibrated on held-out findings, and the decision threshold is the
highest one that still meets the target recall.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traceloom.llm.batches import compute_text_columns
from traceloom.llm.calibration import fit_platt_scaling, recall_threshold
from traceloom.llm.char_network import CharNetwork
from traceloom.llm.columns import seeded_sample, text_or_empty
from traceloom.llm.descent import sigmoid
from traceloom.llm.ragged import segment_starts

CONTEXT_CHARS = 32
# The characters just before a candidate usually hold its key name, so they are pooled separately.
_NAME_CHARS = 12
LEARNED_KIND = "learned"

_SECRETS_SCHEMA = """secrets array<struct<
    kind: string, start: long, end: long, probability: double, match_start: long>>"""


@dataclass(frozen=True)
class SecretRule:
    """A rule that reports the last group of each leftmost `pattern` match, if `min_chars` or longer.

    `hint` is an RE2 prefilter that must match every line `pattern` matches. It lets most lines
    skip the full search.
    """

    kind: str
    pattern: str
    min_chars: int
    hint: str

    def spans(self, line: str) -> Iterator[tuple[int, int, int]]:
        """Yield the start and end of each finding, and the start of its enclosing match."""
        for match in re.finditer(self.pattern, line, re.ASCII):
            start, end = match.span(match.re.groups)
            if end - start >= self.min_chars:
                yield start, end, match.start()


# Findings from these rules are always reported.
FIXED_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""",
        6,
        "[:=]",
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", 20, "AKIA"),
    SecretRule("hex", "[0-9a-f]{24,}", 24, "[0-9a-f]{24}"),
)
# Findings from these rules are reported only if the network accepts them: any assigned value, a
# password in a URL, a value after a credential keyword, and a long token with a digit or mixed case.
CANDIDATE_RULES = (
    SecretRule(
        LEARNED_KIND,
        r"""\w["']?[ \t]{0,8}(?:=>|:=|[:=])[ \t]{0,8}["']?(?!//)([^\s"',;&<>()]+)""",
        8,
        "[:=]",
    ),
    SecretRule(LEARNED_KIND, r"://[^\s:/@]+:([^\s/@]+)@", 4, "://"),
    SecretRule(
        LEARNED_KIND,
        r"(?i)\b(?:bearer|basic|password|passphrase|token|key)(?: is)? ([^\s\"',;]+)",
        8,
        "(?i)bearer |basic |password |passphrase |token |key ",
    ),
    SecretRule(
        LEARNED_KIND,
        r"(?<![\w+/.-])(?=[\w+/.-]*?(?:[0-9]|[a-z][A-Z]))[\w+/.-]{15,}[\w+/]={0,2}",
        16,
        "[0-9]|[a-z][A-Z]",
    ),
)
SECRET_KINDS = [*(rule.kind for rule in FIXED_RULES), LEARNED_KIND]


@dataclass(frozen=True)
class SecretModel:
    """A character-level network with its Platt scaling parameters and decision threshold."""

    network: CharNetwork
    slope: float
    offset: float
    threshold: float

    def probabilities(self, examples: Sequence[tuple[str, str, str]]) -> np.ndarray:
        """Return the probability that each (before, candidate, after) example is a secret."""
        logits = self.network.logits(
            [_build_segments(*example) for example in examples]
        )
        return sigmoid(self.slope * logits.astype(float) + self.offset)


def train_secret_model(
    findings: DataFrame,
    recall: float = 0.98,
    confidence: float = 0.9,
    max_rows: int = 20_000,
    seed: int = 0,
) -> SecretModel:
    """Train a model on labelled `findings` with `before`, `candidate`, `after` and `is_secret`.

    Uses a seeded sample of at most `max_rows` distinct findings. A quarter of each class is held
    out to calibrate the scores and choose a threshold that meets `recall` at the given
    `confidence`. Unlabelled findings are ignored. Raises `ValueError` if either class has fewer
    than four examples.
    """
    if not (0 < recall < 1 and 0 < confidence < 1):
        raise ValueError("recall and confidence must lie strictly between 0 and 1")
    labelled = findings.filter("is_secret IS NOT NULL").select(
        F.right(text_or_empty("before"), F.lit(CONTEXT_CHARS)).alias("before"),
        text_or_empty("candidate").alias("candidate"),
        F.left(text_or_empty("after"), F.lit(CONTEXT_CHARS)).alias("after"),
        F.col("is_secret").cast("boolean"),
    )
    rows = seeded_sample(labelled, max_rows, seed).collect()
    labels = np.array([row.is_secret for row in rows], bool)
    if min(labels.sum(), (~labels).sum()) < 4:
        raise ValueError("at least four true and four false findings are needed")
    is_held_out = np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % 4 == 0

    def build_examples(mask: np.ndarray) -> list[tuple[str, ...]]:
        return [_build_segments(*rows[index][:3]) for index in np.flatnonzero(mask)]

    rng = np.random.default_rng(seed)
    network = CharNetwork.fit(build_examples(~is_held_out), labels[~is_held_out], rng)
    logits = network.logits(build_examples(is_held_out)).astype(float)
    labels = labels[is_held_out]
    slope, offset = fit_platt_scaling(logits, labels)
    threshold = recall_threshold(
        sigmoid(slope * logits[labels] + offset), recall, confidence
    )
    # Cap the threshold so that candidates more likely than not to be secrets are always reported.
    return SecretModel(network, slope, offset, min(threshold, 0.5))


def scan_secrets(
    docs: DataFrame, model: SecretModel, text_col: str = "text"
) -> DataFrame:
    """Add a `secrets` array with the `kind`, `start`, `end` and `probability` of each finding.

    Offsets are in code points, and `end` is exclusive. Findings are sorted by start, then by rule
    order. A learned finding contained in another finding is dropped. Null or empty text has no
    findings. Does not trigger a shuffle.

    `start` is the offset of the secret itself. For fixed rules, `match_start` is the offset of the
    full match (the key name, for an assignment); for learned findings it equals `start`.
    """
    return docs.withColumns(
        compute_text_columns(
            text_col, lambda texts: [_scan_texts(texts, model)], _SECRETS_SCHEMA
        )
    )


def _build_segments(before: str, candidate: str, after: str) -> tuple[str, ...]:
    return before[:-_NAME_CHARS], before[-_NAME_CHARS:], candidate, after


class _Candidate(NamedTuple):
    row: int
    kind: str
    start: int
    end: int
    match_start: int

    def order(self) -> tuple:
        return self.row, self.start, SECRET_KINDS.index(self.kind), -self.end

    def in_context(self, text: str) -> tuple[str, str, str]:
        before = text[max(self.start - CONTEXT_CHARS, 0) : self.start]
        return (
            before,
            text[self.start : self.end],
            text[self.end : self.end + CONTEXT_CHARS],
        )


def _scan_texts(texts: pa.Array, model: SecretModel) -> list[list[tuple]]:
    candidates = sorted(set(_find_candidates(texts)), key=_Candidate.order)
    text_by_row = {
        row: texts[row].as_py() for row in {candidate.row for candidate in candidates}
    }
    examples = [
        candidate.in_context(text_by_row[candidate.row]) for candidate in candidates
    ]
    findings = [[] for _ in range(len(texts))]
    max_end_by_row = [0] * len(texts)
    probabilities = model.probabilities(examples)
    for (row, kind, start, end, match_start), probability in zip(
        candidates, probabilities
    ):
        if kind != LEARNED_KIND or (
            probability >= model.threshold and end > max_end_by_row[row]
        ):
            findings[row].append((kind, start, end, probability, match_start))
            max_end_by_row[row] = max(max_end_by_row[row], end)
    return findings


def _find_candidates(texts: pa.Array) -> Iterator[_Candidate]:
    """Yield the matches of all rules. No rule spans lines, so each line is searched separately."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    rows = lines_by_text.value_parent_indices().to_numpy()
    line_starts = segment_starts(pc.utf8_length(lines).to_numpy() + 1)
    line_starts -= line_starts[lines_by_text.offsets.to_numpy()[rows]]
    for rule in FIXED_RULES + CANDIDATE_RULES:
        for line_index in pc.indices_nonzero(
            pc.match_substring_regex(lines, rule.hint)
        ).to_pylist():
            row = int(rows[line_index])
            offset = int(line_starts[line_index])
            for start, end, match_start in rule.spans(lines[line_index].as_py()):
                reported_start = start if rule.kind == LEARNED_KIND else match_start
                yield _Candidate(
                    row,
                    rule.kind,
                    offset + start,
                    offset + end,
                    offset + reported_start,
                )
