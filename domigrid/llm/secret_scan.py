"""Detect credentials with regex patterns and a linear-chain conditional random field (CRF).

The CRF assigns BIO tags based on token shape, surrounding words and file-level features, using
Viterbi decoding. It catches secrets that the patterns miss, such as vendor tokens, bearer tokens,
passwords in URLs and private key bodies.
"""

import re
from collections.abc import Sequence
from functools import cache

import numpy as np
from pyspark.sql import DataFrame

from domigrid.llm import templates
from domigrid.llm.crf import Example, Feature, Tagger
from domigrid.llm.spans import Span, find_spans
from domigrid.llm.tokens import LINE_START, MARK, N_SIZES, Tokens

PATTERN_KINDS = ("assign", "access", "hex")
N_SYNTHETIC_EXAMPLES = 2500

# The assignment pattern is matched against ASCII-lowercased text.
_ASSIGNMENT_RE = re.compile(
    rb"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
)
_ACCESS_KEY_RE = re.compile(rb"AKIA[A-Z0-9]{16,}")
_HEX_RE = re.compile(rb"[0-9a-f]{24,}")
_MIN_VALUE_LENGTH = 6

# Templates for synthetic config, code and prose. All values are random, in common public formats.
SLOTS = {
    "text": [
        "{line}\n{line}\n{line}\n{line}",
        "{prose} {told} {prose}\n{prose}",
        "{line}",
        "{prose}\n{line}\n{prose} {prose}",
        "{prose} {prose}\n{prose} {prose}",
        "{told}",
    ],
    "line": ["{leak}", "{setting}", "{setting}"],
    "told": [
        "{Word} {words} {leak} {words}{stop}",
        "{Word} {words} {secret=vendor} {words}{stop}",
        "{Word} {words} {secret=vendor}{stop}",
        "{Word} {words} {noun} {words}{stop}",
        "{Word} {word} {noun} is {secret=value}{stop}",
        "The {noun} is {words}{stop}",
        "{Word} {words} {setting} {words}{stop}",
        "{Word} {words}. {leak} {Word} {words}.",
    ],
    "noun": ["password", "passphrase", "secret", "token", "key", "credential"],
    "key": [
        "{noun}",
        "passwd",
        "pwd",
        "pass",
        "api_key",
        "apikey",
        "auth",
        "client_secret",
        "{l:2-8}_{noun}",
        "{A:2-8}_KEY",
        "{A:2-8}_PASS",
        "{A:2-8}_TOKEN",
        "private_key",
        "access_key",
        "SECRET_KEY",
        "X-Api-Key",
        "Password",
        "credentials",
    ],
    "vendor": [
        "ghp_{Z:36}",
        "gho_{Z:36}",
        "github_pat_{Z:22}_{Z:59}",
        "glpat-{Z:20}",
        "AKIA{X:16}",
        "ASIA{X:16}",
        "sk-{Z:32-48}",
        "sk_live_{Z:24}",
        "sk_test_{Z:24}",
        "AIza{Z:35}",
        "xoxb-{9:11-13}-{9:11-13}-{Z:24}",
        "eyJ{Z:17-33}.eyJ{Z:20-90}.{Z:43}",
        "hf_{Z:34}",
        "npm_{Z:36}",
        "SG.{Z:22}.{Z:43}",
    ],
    "value": [
        "{vendor}",
        "{Z:12-44}",
        "{x:12-64}",
        "{z:8-32}",
        "{B:40}",
        "{B:42}==",
        "{A:1}{l:3-8}{9:1-4}{!:1}",
        "{Z:3-6}{!:1}{Z:4-8}",
        "{l:4-9}{9:1-4}",
    ],
    "is": ["=", "=", " = ", ": "],
    "leak": [
        "{key}{is}{secret=value}",
        "{key}{is}{secret=value}",
        '{key}{is}"{secret=value}"',
        "{key}{is}'{secret=value}'",
        '"{key}": "{secret=value}",',
        "export {key}={secret=value}",
        "Authorization: Bearer {secret=value}",
        "Authorization: Basic {secret=value}",
        "{scheme}://{l:3-8}:{secret=login}@{l:3-9}.{l:2-3}/{l:3-8}",
        "--{noun} {secret=value}",
        "{l:3-9}{is}{secret=vendor}",
        '{l:3-9}("{secret=vendor}")',
        "-----BEGIN {armour}-----\n{secret=body}\n-----END {armour}-----",
    ],
    "scheme": ["https", "postgres", "mysql", "mongodb", "redis", "ftp"],
    "login": ["{Z:8-20}", "{l:4-9}{9:1-4}", "{l:6-12}"],
    "armour": ["PRIVATE KEY", "RSA PRIVATE KEY", "OPENSSH PRIVATE KEY"],
    "body": ["{B:64}\n{B:10-62}==", "{B:64}\n{B:64}\n{B:64}\n{B:8-60}"],
    "option": [
        "{l:2-9}",
        "{l:2-7}_{l:2-7}",
        "{A:3-9}",
        "host",
        "port",
        "user",
        "name",
        "id",
    ],
    "plain": [
        "{word}",
        "{figure}",
        "true",
        "false",
        "{l:3-8}{A:1}{l:3-8}{A:1}{l:2-8}",
        "{l:3-7}{9:1}",
        "{x:8}-{x:4}-{x:4}-{x:4}-{x:12}",
        "/{l:3-6}/{l:3-8}/{l:3-8}.{l:2-4}",
        "utf8",
    ],
    "setting": [
        "{option}{is}{plain}",
        '{option}{is}"{plain}"',
        '"{option}": "{plain}",',
        "# {words}",
        "{option} = {plain}({option}, {figure})",
        "{key}{is}None",
        "{key}{is}${A:3-8}_{A:3-8}",
        '{key} = os.environ["{A:3-9}"]',
        "{key}{is}<{l:3-8}>",
        "commit {x:7-40}",
        "import {l:3-9}",
        "sha256: {x:64}",
        "{l:3-8}.{9:1-3}@{l:3-6}{9:0-1}.{l:4-8}.com",
        "+{9:1} ({9:3}) {9:3}-{9:4}",
    ],
}


def match_patterns(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each pattern that meet its minimum length."""
    ascii_text = text.encode("ascii", "replace")
    assignments = _ASSIGNMENT_RE.finditer(ascii_text.lower())
    return [
        *(
            ("assign", *match.span())
            for match in assignments
            if len(match[1]) >= _MIN_VALUE_LENGTH
        ),
        *(("access", *match.span()) for match in _ACCESS_KEY_RE.finditer(ascii_text)),
        *(("hex", *match.span()) for match in _HEX_RE.finditer(ascii_text)),
    ]


def _file_features(tokens: Tokens) -> list[Feature]:
    """Bin each file's punctuation, assignment and line-start ratios to tell code from prose."""
    file_ids = tokens.text + 1
    first_char = tokens.spelling[tokens.place]
    n_tokens = np.maximum(np.bincount(file_ids), 1)

    def bin_ratios(mask: np.ndarray, bin_edges: list[float]) -> np.ndarray:
        ratios = np.bincount(file_ids[mask], minlength=len(n_tokens)) / n_tokens
        return np.searchsorted(bin_edges, ratios)[file_ids]

    punct_bin = bin_ratios(tokens.first == MARK, [0.25, 0.4])
    assign_bin = bin_ratios(
        (first_char == ord("=")) | (first_char == ord(":")), [0.03, 0.08]
    )
    line_bin = bin_ratios(tokens.gap == LINE_START, [0.06, 0.15])
    return [
        Feature(punct_bin * 3 + line_bin, 9),
        Feature(assign_bin * N_SIZES + tokens.size, 3 * N_SIZES),
    ]


def generate_synthetic_examples(
    n_examples: int = N_SYNTHETIC_EXAMPLES, seed: int = 0
) -> list[Example]:
    return templates.made_up_examples(SLOTS, n_examples, seed=seed)


def fit_tagger(examples: Sequence[Example]) -> Tagger:
    """Fit a linear-chain CRF for ``secret`` spans. Use ``spans.sample_examples`` for real data."""
    return Tagger(["secret"], templates.extract_cue_tokens(SLOTS), _file_features).fit(
        examples
    )


@cache
def default_tagger() -> Tagger:
    """Return the default CRF, trained deterministically on synthetic examples."""
    return fit_tagger(generate_synthetic_examples())


def find_secrets(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Add a ``spans`` column with the secrets in each row's full ``text``, without a shuffle.

    A span has ``kind``, ``start``, ``end`` and ``tagged``, which is true if the CRF added it.
    Pattern matches are always kept. Null or empty text has no spans, duplicate rows get identical
    spans, and empty input produces empty output.
    """
    return docs.withColumn(
        "spans", find_spans("text", match_patterns, tagger or default_tagger())
    )
