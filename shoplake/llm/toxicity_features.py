"""Dense text features for the toxicity classifier."""

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoplake.llm.arrays import group_by_key, hash_rows, segment_ids, segment_reduce
from shoplake.llm.tasks import Columns
from shoplake.llm.words import hash_words, split_words

# Common English insults, recognized even when there is too little labelled data to learn them.
INSULTS = """
    clown creep disgusting dumb fool idiot idiots imbecile jerk loser losers moron morons pathetic
    scum stupid trash ugly useless worthless
""".split()
# Second-person pronouns in English, German, French and Spanish, one language per line.
SECOND_PERSON = """
    you your yours yourself you're u ur
    du dich dir dein deine euch
    tu toi ton vous votre
    tú ti usted ustedes vosotros
""".split()

FEATURES = (
    "words",
    *(
        f"{kind}_{measure}"
        for kind in ("word", "stem")
        for measure in ("density", "strong_density", "strong_count", "strongest")
    ),
    "insult_density",
    "second_person_density",
    "aimed_density",
    "aim_closeness",
    "capital_rate",
    "shouted_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscated_rate",
    "obfuscated_abuse_rate",
)

_STEM_LENGTH = 4
_STRONG_WEIGHT = 0.6
_SECOND_PERSON_WINDOW = 4
# Matches digits or symbols between letters, or the same letter three times in a row.
_OBFUSCATED = "|".join(
    [r"\pL[013457@$!*#]+\pL", *(3 * c for c in string.ascii_lowercase)]
)
_LOOKALIKES = str.maketrans("013457@$!", "oieastasi", "*#")
_REPEATED_CHARS = re.compile(r"(.)\1{2,}")


@dataclass(frozen=True)
class Lexicon:
    """Learned `terms` and their `weights` in [0, 1], with a row per term and a column per fold."""

    terms: pa.Array
    weights: np.ndarray

    def weigh(
        self, terms: pa.Array, codes: np.ndarray, folds: np.ndarray
    ) -> np.ndarray:
        """Look up the weight of each `terms[code]` in its fold. Unknown terms get zero."""
        rows = pc.index_in(terms, self.terms).fill_null(-1).to_numpy()[codes]
        matched = np.flatnonzero(rows >= 0)
        weights = np.zeros(len(codes))
        weights[matched] = self.weights[rows[matched], folds[matched]]
        return weights


class _TokenizedTexts:
    """A batch of texts split into words, with each distinct word's normalized form and stem."""

    def __init__(self, batch: pa.RecordBatch):
        self.texts = batch["text"].cast(pa.large_binary()).to_pylist()
        self.words = split_words(self.texts, lower=False)
        self.text_of = segment_ids(self.words.bounds)
        self.spelled = self.words.vocabulary.cast(pa.string())
        trimmed = pc.utf8_trim(pc.utf8_lower(self.spelled), string.punctuation)
        self.is_obfuscated = pc.match_substring_regex(trimmed, _OBFUSCATED)
        obfuscated = trimmed.filter(self.is_obfuscated).to_pylist()
        normalized = [
            _REPEATED_CHARS.sub(r"\1", word.translate(_LOOKALIKES))
            for word in obfuscated
        ]
        self.plain = pc.replace_with_mask(
            trimmed, self.is_obfuscated, pa.array(normalized, "string")
        )
        prefixes = pc.utf8_slice_codeunits(self.plain, 0, _STEM_LENGTH)
        self.stems = pc.binary_join_element_wise(prefixes, "*", "")

    def marks(self, vocabulary_mask: pa.Array) -> np.ndarray:
        """Expand a mask over the vocabulary to a mask over all word occurrences."""
        return vocabulary_mask.to_numpy(zero_copy_only=False)[self.words.codes]

    def rate(self, values: np.ndarray) -> np.ndarray:
        """Return the mean of the per-word values for each text."""
        return segment_reduce(values, self.words.bounds) / np.maximum(
            self.words.counts, 1
        )

    def byte_rate(self, characters: str) -> np.ndarray:
        """Return the fraction of each text's bytes that are among the given ASCII characters."""
        other_bytes = bytes(range(256)).translate(None, characters.encode())
        return np.array(
            [len(t.translate(None, other_bytes)) / max(len(t), 1) for t in self.texts]
        )

    def distances(self, positions: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return each position's distance in words to the nearest target in the same text."""
        nearest = np.full(len(positions), np.inf)
        next_indices = np.searchsorted(targets, positions)
        for neighbour in (next_indices - 1, next_indices) if len(targets) else ():
            target = targets.take(neighbour, mode="clip")
            is_same_text = self.text_of[target] == self.text_of[positions]
            nearest = np.minimum(
                nearest, np.where(is_same_text, abs(target - positions), np.inf)
            )
        return nearest


def term_uses(batch: pa.RecordBatch) -> Columns:
    """Return one (term, fold, context) row per distinct word or stem in each text.

    The context is a hash of the words around the term's first occurrence, so duplicate texts
    produce the same context.
    """
    tokenized = _TokenizedTexts(batch)
    codes = tokenized.words.codes
    hashes = hash_words(tokenized.words.vocabulary)[codes]
    has_next_word = tokenized.text_of == np.append(tokenized.text_of[1:], -1)
    contexts = hash_rows(
        np.roll(hashes * has_next_word, 1), np.roll(hashes, -1) * has_next_word
    )
    terms, positions = [], []
    for word_forms in (tokenized.plain, tokenized.stems):
        term_ids = word_forms.dictionary_encode().indices.to_numpy()[codes]
        first_occurrences = group_by_key(
            tokenized.text_of * len(word_forms) + term_ids
        ).first
        terms.append(word_forms.take(codes[first_occurrences]))
        positions.append(first_occurrences)
    all_positions = np.concatenate(positions)
    return {
        "term": pa.concat_arrays(terms),
        "fold": batch["fold"].take(tokenized.text_of[all_positions]),
        "context": contexts[all_positions].view(np.int64),
    }


def build_feature_matrix(batch: pa.RecordBatch, lexicon: Lexicon) -> np.ndarray:
    """Return one row of `FEATURES` per text, using the lexicon weights for the text's `fold`."""
    tokenized = _TokenizedTexts(batch)
    words = tokenized.words
    rate = tokenized.rate
    expand_mask = tokenized.marks
    features = {"words": words.counts}
    is_abuse = expand_mask(pc.is_in(tokenized.plain, pa.array(INSULTS)))
    features["insult_density"] = rate(is_abuse)
    folds = batch["fold"].to_numpy()[tokenized.text_of]
    for kind, terms in (("word", tokenized.plain), ("stem", tokenized.stems)):
        weights = lexicon.weigh(terms, words.codes, folds)
        is_strong = weights >= _STRONG_WEIGHT
        is_abuse |= is_strong
        features[f"{kind}_density"] = rate(weights)
        features[f"{kind}_strong_density"] = rate(is_strong)
        features[f"{kind}_strong_count"] = segment_reduce(is_strong, words.bounds)
        features[f"{kind}_strongest"] = segment_reduce(
            weights, words.bounds, np.maximum
        )

    is_second_person = expand_mask(pc.is_in(tokenized.plain, pa.array(SECOND_PERSON)))
    distances = tokenized.distances(
        np.flatnonzero(is_abuse), np.flatnonzero(is_second_person)
    )
    proximity = np.zeros(len(words.codes))
    proximity[is_abuse] = 1 / np.maximum(distances, 1)
    is_obfuscated = expand_mask(tokenized.is_obfuscated)
    is_long = pc.greater(pc.binary_length(tokenized.plain), 2)
    features |= {
        "second_person_density": rate(is_second_person),
        "aimed_density": rate(proximity >= 1 / _SECOND_PERSON_WINDOW),
        "aim_closeness": segment_reduce(proximity, words.bounds, np.maximum),
        "capital_rate": tokenized.byte_rate(string.ascii_uppercase),
        "shouted_rate": rate(
            expand_mask(pc.and_(pc.utf8_is_upper(tokenized.spelled), is_long))
        ),
        "punctuation_rate": tokenized.byte_rate(string.punctuation),
        "exclamation_rate": tokenized.byte_rate("!?"),
        "obfuscated_rate": rate(is_obfuscated),
        "obfuscated_abuse_rate": rate(is_obfuscated & is_abuse),
    }
    return np.column_stack([features[name] for name in FEATURES])
