"""Dense text features for the toxicity classifier."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sunledger.llm.common.arrays import pack_column, unpack_column
from sunledger.llm.common.texts import TokenizedTexts, build_byte_mask

# Common English insults, matched independently of the learned lexicon.
INSULTS = (
    "asshole bastard bitch clown creep cretin dickhead disgusting dumb dumbass fool freak fuck fucker idiot idiots "
    "imbecile jerk loser losers moron morons pathetic prick scum scumbag shit slut stupid trash ugly vermin worthless"
).split()
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    "you your yours yourself yourselves du dich dir dein deine euch euer tu toi vous votre vos tú usted ustedes tus"
).split()
# Words are also looked up by prefixes of these lengths, to match inflected forms not seen in training.
STEM_LENGTHS = (4, 6)

FEATURES = (
    *(
        f"{lexicon}_{metric}"
        for lexicon in ("insult", "word", "stem")
        for metric in ("hits", "density", "peak")
    ),
    "second_peak",
    "strong_density",
    "second_person_rate",
    "second_person_proximity",
    "capitals_rate",
    "shouting_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "obfuscated_hits",
    "words",
)

_WORD_BYTES = build_byte_mask(rb"[0-9A-Za-z@$*\x80-\xFF]")
_RATE_BYTE_MASKS = {
    "capitals_rate": build_byte_mask(rb"[A-Z]"),
    "punctuation_rate": build_byte_mask(rb"[!-/:-@\[-`{-~]"),
    "exclamation_rate": build_byte_mask(rb"[!?]"),
}
# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = np.frombuffer(bytes.maketrans(b"013457@$", b"oieastas"), np.uint8)
_OBFUSCATION_PATTERN = r"\pL[0-9@$*]+\pL|aaa|eee|iii|ooo|uuu"


@dataclass(frozen=True)
class Lexicon:
    """Learned terms, in the format produced by `extract_terms`, and their log-odds toxicity weights."""

    terms: pa.Array
    weights: np.ndarray

    def weigh(self, terms: pa.Array) -> np.ndarray:
        """Return the weight of each term, or 0 for out-of-vocabulary terms."""
        return np.append(self.weights, 0.0)[
            pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
        ]


def tokenize_and_normalize(texts: pa.Array) -> tuple[TokenizedTexts, pa.Array]:
    """Return the tokenized texts and their normalized vocabulary (lowercased, with leetspeak mapped to letters)."""
    tokens = TokenizedTexts.of(texts, _WORD_BYTES, split_at_wide_marks=True)
    data, offsets = unpack_column(
        pc.ascii_trim(pc.ascii_rtrim(pc.utf8_lower(tokens.spellings), "@$"), "*")
    )
    return tokens, pack_column(_LEETSPEAK_TABLE[data], offsets).view(pa.string())


def extract_terms(words: pa.Array) -> list[pa.Array]:
    """Return the lookup terms: the words themselves, then each stem plus a hyphen (null if the word is too short)."""
    lengths = pc.utf8_length(words)
    return [words] + [
        pc.if_else(
            pc.greater_equal(lengths, stem_length),
            pc.utf8_replace_slice(words, stem_length, 1 << 30, "-"),
            None,
        )
        for stem_length in STEM_LENGTHS
    ]


def extract_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one row of `FEATURES` per text, computed over the full text. An empty text yields all zeros."""
    tokens, normalized_vocab = tokenize_and_normalize(texts)
    token_counts = tokens.counts.clip(1)

    def is_in(word_list: list[str]) -> np.ndarray:
        return pc.is_in(normalized_vocab, pa.array(word_list)).to_numpy(
            zero_copy_only=False
        )

    def find_positions(vocab_mask: np.ndarray | pa.Array) -> np.ndarray:
        return np.flatnonzero(np.asarray(vocab_mask)[tokens.codes])

    def rate_per_text(positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, tokens.word_bounds)) / token_counts

    word_weights, *stem_weights = map(lexicon.weigh, extract_terms(normalized_vocab))
    weights = {
        "insult": is_in(INSULTS).astype(float),
        "word": word_weights,
        "stem": np.max(stem_weights, axis=0),
    }
    max_weights = np.max(list(weights.values()), axis=0)
    hit_positions = find_positions(max_weights > 0)
    hit_text_idx = tokens.text_of(hit_positions)
    hit_codes = tokens.codes[hit_positions]

    def sum_per_text(hit_values: np.ndarray) -> np.ndarray:
        return np.bincount(hit_text_idx, hit_values, len(texts))

    def nth_largest_per_text(hit_values: np.ndarray, n: int = 1) -> np.ndarray:
        sorted_values = np.append(
            hit_values[np.lexsort([hit_values, hit_text_idx])], 0.0
        )
        offsets = np.searchsorted(hit_positions, tokens.word_bounds)
        return sorted_values[np.where(np.diff(offsets) >= n, offsets[1:] - n, -1)]

    pronoun_positions = find_positions(is_in(SECOND_PERSON_PRONOUNS))
    is_obfuscated = np.asarray(
        pc.match_substring_regex(tokens.spellings, _OBFUSCATION_PATTERN)
    )
    is_all_caps = pc.and_(
        pc.utf8_is_upper(tokens.spellings),
        pc.greater(pc.utf8_length(tokens.spellings), 2),
    )
    columns = {
        "second_peak": nth_largest_per_text(max_weights[hit_codes], 2),
        "strong_density": sum_per_text(np.exp(max_weights[hit_codes])) / token_counts,
        "second_person_rate": rate_per_text(pronoun_positions),
        "second_person_proximity": nth_largest_per_text(
            _pronoun_proximity(tokens, hit_positions, pronoun_positions)
        ),
        "shouting_rate": rate_per_text(find_positions(is_all_caps)),
        "obfuscation_rate": rate_per_text(find_positions(is_obfuscated)),
        "obfuscated_hits": sum_per_text(is_obfuscated[hit_codes]),
        "words": tokens.counts,
    }
    for name, vocab_weights in weights.items():
        hit_weights = vocab_weights[hit_codes]
        columns[f"{name}_hits"], columns[f"{name}_peak"] = sum_per_text(
            hit_weights > 0
        ), nth_largest_per_text(hit_weights)
        columns[f"{name}_density"] = sum_per_text(hit_weights) / token_counts
    for name, byte_mask in _RATE_BYTE_MASKS.items():
        byte_positions = np.flatnonzero(
            np.frombuffer(tokens.data.tobytes().translate(byte_mask.tobytes()), bool)
        )
        columns[name] = np.diff(
            np.searchsorted(byte_positions, tokens.text_bounds)
        ) / np.diff(tokens.text_bounds).clip(1)
    return np.column_stack([columns[name] for name in FEATURES])


def _pronoun_proximity(
    tokens: TokenizedTexts, hit_positions: np.ndarray, pronoun_positions: np.ndarray
) -> np.ndarray:
    """Return each hit's inverse token distance to the nearest pronoun in the same text, or 0 if there is none."""
    if not len(pronoun_positions):
        return np.zeros(len(hit_positions))
    nearest = pronoun_positions[
        (np.searchsorted(pronoun_positions, hit_positions) - [[1], [0]]).clip(
            0, len(pronoun_positions) - 1
        )
    ]
    return (
        (tokens.text_of(nearest) == tokens.text_of(hit_positions))
        / np.abs(nearest - hit_positions).clip(1)
    ).max(axis=0)
