"""Toxicity labeling functions for weak supervision: lexicon and regex voters that vote on a text or abstain."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barhouse.llm.words import Words, run_starts

# Prefix lengths used for stemming. A word also matches its prefix followed by "*", which covers inflections.
STEM_LENGTHS = (4, 5, 6)
# Size of the co-occurrence window, in words.
PASSAGE_WORDS = 200


@dataclass(frozen=True)
class Voter:
    """Votes ``toxic`` or clean if a text matches the RE2 ``pattern`` or has ``together`` co-occurring ``terms``."""

    name: str
    terms: tuple[str, ...] = ()
    pattern: str | None = None
    toxic: bool = True
    together: int = 1


def _lexicon_voter(name: str, terms: str, toxic: bool = True) -> Voter:
    return Voter(name, tuple(terms.split()), toxic=toxic)


# Common English signals of abuse and civility. They can be noisy: the label model estimates their reliability.
BUILT_IN_VOTERS = (
    _lexicon_voter(
        "stupidity",
        "idiot* moron* imbeci* cretin* stupid* dumbass dimwit halfwit nitwit brainless",
    ),
    _lexicon_voter(
        "contempt",
        "loser* pathetic worthless disgusting despicable repulsive contemptible",
    ),
    _lexicon_voter(
        "name_calling", "scum* vermin trash filth clown jerk lowlife freak creep"
    ),
    _lexicon_voter(
        "profanity",
        "fuck* shit shitty bullshit asshol* bitch* bastard* dickhead wanker*",
    ),
    _lexicon_voter(
        "courtesy",
        "please thanks thank appreciate kindly sincerely respectfully",
        toxic=False,
    ),
    Voter(
        "personal_attack",
        pattern=r"(?i)\byou(?:'re| are) (?:such|nothing but|just) an? ",
    ),
    Voter(
        "hostility",
        pattern=r"(?i)\b(?:shut up|go to hell|drop dead|kill yourself|i will (?:kill|hurt) you)\b",
    ),
    Voter(
        "masked_profanity",
        pattern=r"(?i)\b(?:f[*#@]{1,2}c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole)",
    ),
    Voter("shouting", pattern=r"[A-Z]{4}!* [A-Z]{4,}!* [A-Z]{4}"),
    Voter("exclaiming", pattern=r"[!?]{2}"),
)


class Terms:
    """The terms (words and their stems) of each text in a block."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        words = Words(texts)
        encoded = words.strings().dictionary_encode()
        self._rows = words.rows()
        self._words = encoded.indices.to_numpy()
        self._vocabulary = encoded.dictionary.cast(pa.string())

    def find(self, query_terms: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (text index, term index) pairs for matches of ``query_terms``."""
        positions, term_ids = self._occurrences(query_terms)
        return _distinct_pairs(self._rows[positions], term_ids)

    def tally(self, labels: np.ndarray) -> pa.Table:
        """Return each ``term`` with its document frequency (``texts``) and the sum of those labels (``toxic``)."""
        tables = []
        for length in (None, *STEM_LENGTHS):
            forms = self._forms(length).dictionary_encode()
            rows, term_ids = _distinct_pairs(
                self._rows, forms.indices.to_numpy()[self._words]
            )
            terms = pc.binary_join_element_wise(
                forms.dictionary, "*" if length else "", ""
            )
            label_sums = np.bincount(term_ids, labels[rows]).astype(float)
            table = pa.table(
                {"term": terms, "texts": np.bincount(term_ids), "toxic": label_sums}
            )
            tables.append(
                table.filter(
                    pc.greater_equal(pc.utf8_length(forms.dictionary), length or 0)
                )
            )
        return pa.concat_tables(tables)

    def votes(self, voters: Sequence[Voter]) -> np.ndarray:
        """Return a boolean [text, voter] matrix that is true where the voter votes on the text."""
        terms = sorted({term for voter in voters for term in voter.terms})
        positions, term_ids = self._occurrences(terms)
        votes = np.zeros((len(self.texts), len(voters)), bool)
        for column, voter in enumerate(voters):
            if voter.pattern:
                matched = pc.match_substring_regex(self.texts, voter.pattern)
                votes[:, column] = matched.fill_null(False).to_numpy(
                    zero_copy_only=False
                )
            in_lexicon = np.fromiter(
                map(set(voter.terms).__contains__, terms), bool, len(terms)
            )
            hits = np.unique(positions[in_lexicon[term_ids]])
            last = hits[voter.together - 1 :]
            first = hits[: len(last)]
            in_window = (last - first < PASSAGE_WORDS) & (
                self._rows[first] == self._rows[last]
            )
            votes[self._rows[first[in_window]], column] = True
        return votes

    def _occurrences(self, query_terms: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the word position in the block and the term index of every match of ``query_terms``."""
        positions, term_ids = [], []
        for length in (None, *STEM_LENGTHS):
            query_forms = [
                term.removesuffix("*") if _stem_length(term) == length else None
                for term in query_terms
            ]
            match_ids = pc.index_in(
                self._forms(length), pa.array(query_forms, pa.string()), skip_nulls=True
            )
            match_ids = match_ids.fill_null(-1).to_numpy()[self._words]
            positions.append(np.flatnonzero(match_ids >= 0))
            term_ids.append(match_ids[positions[-1]])
        return np.concatenate(positions), np.concatenate(term_ids)

    def _forms(self, length: int | None) -> pa.Array:
        return (
            pc.utf8_slice_codeunits(self._vocabulary, 0, length)
            if length
            else self._vocabulary
        )


def _stem_length(term: str) -> int | None:
    return len(term) - 1 if term.endswith("*") else None


def _distinct_pairs(
    rows: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(rows << 32 | values)
    pairs = pairs[run_starts(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF
