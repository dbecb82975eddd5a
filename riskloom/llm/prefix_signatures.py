"""Prefix-filter signatures, which guarantee that any two similar sets share at least one signature.

Tokens are sorted in a global order, rarest frequency class first. Each token starts one signature: a rare token on
its own, and a frequent token combined with the next one or two, which is far more selective.

Suppose B lacks x of A's n tokens and has y additional ones. Their Jaccard similarity is at least t if and only if
x + t y <= (1 - t) n. A missing token invalidates at most k of A's k-token signatures, and an added token at most
k - 1. If each such signature has weight min(1 / k, t / (k - 1)), the invalidated signatures weigh at most
(1 - t) n in total. The first signature shared by A and B therefore lies, in both sets, within the prefix extended up
to that weight. This follows Wang et al., "Local Similarity Search for Unstructured Text" (2016), but combines only
adjacent tokens, so a set never has more signatures than tokens.
"""

from fractions import Fraction

import numpy as np

from riskloom.llm.ragged import Ragged, lengths_to_offsets
from riskloom.llm.words import mix64

# A token's class is ceil(log2(frequency)). Tokens above the first limit (in more than 16 sets) are indexed in
# pairs, and those above the second (in more than 256 sets) in triples.
CLASS_LIMITS = (4, 8)

_HASH_BITS = 57
_UNIT = 1 << 16


def ordered_token(shingle: str, frequency: str) -> str:
    """Return SQL for a shingle's sort key: frequency class, then hash, so that combinations mix different passages."""
    return f"shiftleft(ceil(log2({frequency})), {_HASH_BITS}) | shiftrightunsigned({shingle}, {64 - _HASH_BITS})"


def _weights(threshold: Fraction) -> np.ndarray:
    """Return signature weights by token count, for the widths at which a full set exceeds the mismatch budget."""
    weights = [0, _UNIT]
    for width in range(2, len(CLASS_LIMITS) + 2):
        if (
            weight := int(_UNIT * min(Fraction(1, width), threshold / (width - 1)))
        ) > _UNIT * (1 - threshold):
            weights.append(weight)
    return np.int64(weights)


def _exclusive_prefix_sums(rows: Ragged, values: np.ndarray) -> np.ndarray:
    cumulative = lengths_to_offsets(values)
    return cumulative[:-1] - rows.each(cumulative[rows.offsets[:-1]])


def compute_prefix_signatures(
    sizes: np.ndarray, tokens: Ragged, threshold: Fraction
) -> tuple[Ragged, np.ndarray]:
    """Return each set's signatures and, per signature, the maximum overlap with a set that first matches on it.

    ``tokens`` holds the sorted :func:`ordered_token` values of the shingles that also occur in other sets. The
    remaining shingles, up to ``sizes``, sort first and count towards the prefix without needing a signature.
    """
    sorted_tokens = tokens.values
    weights = _weights(threshold)
    widths = np.minimum(
        1 + np.searchsorted(CLASS_LIMITS, sorted_tokens >> _HASH_BITS), len(weights) - 1
    )

    preceding_weight = _UNIT * tokens.each(
        sizes - tokens.lengths
    ) + _exclusive_prefix_sums(tokens, weights[widths])
    slack = 1 - threshold
    in_prefix = preceding_weight * slack.denominator <= tokens.each(
        sizes * _UNIT * slack.numerator
    )
    starts = np.flatnonzero(in_prefix)
    stops = tokens.each(tokens.offsets[1:])[in_prefix]
    signatures = mix64(sorted_tokens[starts])
    for distance in range(1, len(weights) - 1):
        extends = (widths[starts] > distance) & (starts + distance < stops)
        signatures[extends] = mix64(
            signatures[extends]
            + sorted_tokens[starts[extends] + distance].view(np.uint64)
        )

    max_overlap = tokens.each(tokens.lengths) - _exclusive_prefix_sums(
        tokens, widths == 1
    )
    return (
        Ragged(signatures.view(np.int64), lengths_to_offsets(tokens.sums(in_prefix))),
        max_overlap[in_prefix],
    )
