"""Token classes for the abuse grammar: a built-in lexicon, plus terms learned from labelled documents."""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeshelf.llm.abuse_grammar import Symbol
from citeshelf.llm.batches import (
    LETTER,
    MARK,
    SEPARATOR,
    Tokens,
    distinct,
    map_partitions,
    append_suffix,
)
from citeshelf.operators.joins import skew_aware_join

Lexicon = Mapping[str, Symbol]

# Common English words for each class, then a few French, German and Spanish ones. A trailing * matches any suffix.
_WORDS_BY_SYMBOL = {
    Symbol.PAUSE: ", :",
    Symbol.STOP: ". ! ? ;",
    Symbol.QUOTE: '"',
    Symbol.NEGATION: "not never nobody hardly isn't aren't wasn't weren't don't doesn't didn't won't wouldn't "
    "pas jamais nicht kein keine niemals nunca",
    Symbol.DENIAL: "no",
    Symbol.REPORTING: "said says wrote writes called claimed claims shouted quoted told dit écrit sagte schrieb dijo",
    Symbol.SPEAKER: "i i've we we've j'ai ich wir",
    Symbol.TARGET: "you you're yourself yourselves him her them toi vous dich euch eres usted",
    Symbol.POSSESSIVE: "your yours votre deine",
    Symbol.RELATIVE: "family wife husband partner kids children son daughter mother father friends famille familie",
    Symbol.QUANTIFIER: "all both each every single last one of whole entire",
    Symbol.INTENT: "will i'll we'll gonna going shall should want wanna vais werde voy",
    Symbol.HARM: "kill hurt murder stab shoot strangle beat destroy burn punch tuer töten matar",
    Symbol.SLUR: "idiot* moron* imbecil* cretin* stupid dumb loser losers scum scumbag trash pathetic worthless "
    "disgusting clown clowns jerk bastard* asshole* bitch* vermin "
    "imbécil* crétin* connard* abruti* trottel dummkopf abschaum estúpido estúpida escoria",
}
BUILT_IN_LEXICON: Lexicon = {
    word: symbol for symbol, words in _WORDS_BY_SYMBOL.items() for word in words.split()
} | {"\n": Symbol.LINE}

STEM_LENGTHS = range(4, 8)
MIN_DOCUMENTS = 3
HIGH_CONFIDENCE_PRECISION = 0.9
LOW_CONFIDENCE_PRECISION = 0.5
DENSE_SHARE = 0.005

_LETTERS = f"{string.ascii_lowercase}{string.digits}'".encode()
_BYTE_KINDS = bytes(
    (
        LETTER
        if byte in _LETTERS or byte > 127
        else MARK if chr(byte) in BUILT_IN_LEXICON else SEPARATOR
    )
    for byte in range(256)
)
_PUNCTUATION_REPLACEMENTS = {"[“”„«»]": '"', "[‘’]": "'", "…": ".", "[ ¿¡–—]": " "}


def tokenize(texts: pa.Array) -> tuple[Tokens, pa.Array, np.ndarray]:
    """Return the lowercase word and punctuation tokens, their vocabulary, and each token's vocabulary index."""
    for pattern, replacement in _PUNCTUATION_REPLACEMENTS.items():
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    tokens = Tokens.of(pc.utf8_lower(texts), _BYTE_KINDS)
    vocabulary, word_indices = distinct(tokens.strings)
    return tokens, pc.ascii_trim(vocabulary, "'"), word_indices


def _generate_candidate_terms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield lexicon lookup keys for the words, least specific first. A stem is empty if the word is too short."""
    for length in STEM_LENGTHS:
        stems = append_suffix(pc.utf8_slice_codeunits(words, 0, length), "*")
        yield pc.if_else(pc.greater_equal(pc.utf8_length(words), length), stems, "")
    yield words


def _lookup_term_indices(
    words: pa.Array, known_terms: list[str]
) -> Iterator[np.ndarray]:
    """For each candidate form, yield the index of each word's term in `known_terms`, or the list's length if absent."""
    value_set = pa.array(known_terms, words.type)
    return (
        pc.index_in(terms, value_set).fill_null(len(known_terms)).to_numpy()
        for terms in _generate_candidate_terms(words)
    )


def classify(words: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return the symbol of the most specific lexicon entry matching each word."""
    symbols = np.zeros(len(words), np.uint8)
    lexicon_symbols = np.array([*lexicon.values(), Symbol.WORD], np.uint8)
    for term_indices in _lookup_term_indices(words, list(lexicon)):
        symbols = np.where(
            term_indices < len(lexicon), lexicon_symbols[term_indices], symbols
        )
    return symbols


def learn_terms(labelled_df: DataFrame) -> Lexicon:
    """Learn abusive words and stems beyond the built-in lexicon from distinct texts (`text`) and labels (`toxic`).

    A candidate is a SLUR if nearly all texts containing it are toxic. Otherwise it is a DOUBTFUL_SLUR if most texts in
    which it has a high term frequency are toxic. Each toxic text without a built-in slur then votes for its candidate
    with the highest support. This excludes rare words that merely co-occur with an insult, however often the text is
    duplicated.
    """
    labelled_df = labelled_df.select("text", "toxic")
    counts_df = map_partitions(
        labelled_df,
        _count_terms,
        "term string, texts long, toxic long, dense long, dense_toxic long",
    )
    counts_df = counts_df.groupBy("term").agg(
        *[F.sum(name).alias(name) for name in counts_df.columns[1:]]
    )

    def compute_support(toxic_col: str, total_col: str, min_precision: float) -> Column:
        is_reliable = (F.col(toxic_col) >= MIN_DOCUMENTS) & (
            F.col(toxic_col) >= min_precision * F.col(total_col)
        )
        return F.when(is_reliable, F.col(toxic_col) ** 2 / F.col(total_col))

    high_confidence_support = compute_support(
        "toxic", "texts", HIGH_CONFIDENCE_PRECISION
    )
    low_confidence_support = compute_support(
        "dense_toxic", "dense", LOW_CONFIDENCE_PRECISION
    )
    scored_df = counts_df.select(
        "term",
        high_confidence_support.isNotNull().alias("sure"),
        F.coalesce(high_confidence_support, low_confidence_support).alias("support"),
    )
    sort_key = F.struct(
        -F.col("support"),
        F.col("term").endswith("*"),
        -F.length("term"),
        "term",
        "sure",
    )
    candidates_df = (
        scored_df.filter("term != ''").dropna().select("term", sort_key.alias("choice"))
    )
    toxic_df = labelled_df.filter("toxic").select(F.xxhash64("text"), "text")
    text_candidates_df = skew_aware_join(
        map_partitions(
            toxic_df, _extract_terms_from_unmatched_texts, "voter long, term string"
        ),
        candidates_df,
        "term",
    )
    votes_df = (
        text_candidates_df.groupBy("voter")
        .agg(F.min("choice").alias("choice"))
        .groupBy("choice.term", "choice.sure")
        .count()
    )
    # Each text votes once, so this collects fewer rows than there are labelled texts.
    selected_terms = votes_df.filter(F.col("count") >= MIN_DOCUMENTS).collect()
    return {
        term: Symbol.SLUR if is_high_confidence else Symbol.DOUBTFUL_SLUR
        for term, is_high_confidence, _ in sorted(selected_terms)
    }


def _extract_terms_from_unmatched_texts(
    batches: Iterator[list[pa.Array]],
) -> Iterator[list]:
    """Yield the distinct terms of each text that contains no built-in slur."""
    for text_hashes, texts in batches:
        tokens, vocabulary, word_indices = tokenize(texts)
        slur_counts = tokens.sums(
            (classify(vocabulary, BUILT_IN_LEXICON) == Symbol.SLUR)[
                word_indices
            ].astype(np.int64)
        )
        token_to_text = tokens.owners
        for terms, word_to_term in map(distinct, _generate_candidate_terms(vocabulary)):
            pair_keys = np.unique(
                (token_to_text * len(terms) + word_to_term[word_indices])[
                    slur_counts[token_to_text] == 0
                ]
            )
            text_indices, term_indices = np.divmod(pair_keys, len(terms))
            yield [text_hashes.take(text_indices), terms.take(term_indices)]


def _count_terms(batches: Iterator[list[pa.Array]]) -> Iterator[list]:
    for texts, labels in batches:
        tokens, vocabulary, word_indices = tokenize(texts)
        token_to_text = tokens.owners
        is_toxic = labels.to_numpy(zero_copy_only=False)
        unknown_words = pc.if_else(
            classify(vocabulary, BUILT_IN_LEXICON) == Symbol.WORD, vocabulary, ""
        )
        for terms, word_to_term in map(
            distinct, _generate_candidate_terms(unknown_words)
        ):
            pair_keys, term_frequencies = np.unique(
                token_to_text * len(terms) + word_to_term[word_indices],
                return_counts=True,
            )
            text_indices, term_indices = np.divmod(pair_keys, len(terms))
            toxic_mask = is_toxic[text_indices]
            dense_mask = term_frequencies >= np.maximum(
                2, DENSE_SHARE * tokens.counts[text_indices]
            )
            subsets = (
                term_indices,
                term_indices[toxic_mask],
                term_indices[dense_mask],
                term_indices[dense_mask & toxic_mask],
            )
            yield [
                terms,
                *(np.bincount(subset, minlength=len(terms)) for subset in subsets),
            ]
