"""Text expressions: page cleaning, previews and the English keyword analyser.

Everything here returns a Spark ``Column`` built from built-in functions, so
it runs inside the JVM with no Python worker.  The analyser turns text into
lexemes with word positions:

1. tokens are maximal runs of Unicode letters or digits in the lower-cased
   text, numbered 1, 2, ... before anything is removed;
2. English stop words are dropped but keep using up their number;
3. tokens longer than three characters pass four suffix rewrites in order
   (a light form of the first step of Porter's stemmer).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode White_Space plus the four ASCII separators U+001C..U+001F.
WHITESPACE_RUN = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]+"
TOKEN = r"[\p{L}\p{N}]+"

# The English stop list of the keyword index: 127 words, in their usual order.
STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your",
    "yours", "yourself", "yourselves", "he", "him", "his", "himself", "she", "her",
    "hers", "herself", "it", "its", "itself", "they", "them", "their", "theirs",
    "themselves", "what", "which", "who", "whom", "this", "that", "these", "those",
    "am", "is", "are", "was", "were", "be", "been", "being", "have", "has", "had",
    "having", "do", "does", "did", "doing", "a", "an", "the", "and", "but", "if",
    "or", "because", "as", "until", "while", "of", "at", "by", "for", "with",
    "about", "against", "between", "into", "through", "during", "before", "after",
    "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where",
    "why", "how", "all", "any", "both", "each", "few", "more", "most", "other",
    "some", "such", "no", "nor", "not", "only", "own", "same", "so", "than", "too",
    "very", "s", "t", "can", "will", "just", "don", "should", "now",
)

# Suffix rewrites for tokens longer than three characters, applied in order.
STEM_RULES = (
    (r"(ss|i)es$", "$1"),                                   # sses -> ss, ies -> i
    (r"([\p{L}&&[^su]])s$", "$1"),                          # drop s after a letter other than s, u
    (r"^(?=.*[aeiouy].*(?:ed|ing)$)(.*[^e])(?:ed|ing)$", "$1"),  # drop ed/ing after a vowel, not after e
    (r"([\p{L}&&[^aeiou]])y$", "$1i"),                      # final y after a consonant -> i
)

LEXEME_TYPE = "array<struct<lexeme:string,positions:array<int>>>"


def clean_text(text: Column) -> Column:
    """Clean one page of extracted text.

    NULL or empty gives ''.  Every white-space run becomes one space; a page that
    is then only digits (and a trailing space) becomes ''; a page that starts
    with 'Chapter', a space and a digit becomes ''; finally both ends are trimmed,
    so a leading white space protects a page from the two erasing rules.
    """
    collapsed = F.regexp_replace(F.coalesce(text, F.lit("")), WHITESPACE_RUN, " ")
    erased = (
        F.when(collapsed.rlike(r"^\p{Nd}+ ?$"), F.lit(""))
        .when(collapsed.rlike(r"^Chapter \p{Nd}"), F.lit(""))
        .otherwise(collapsed)
    )
    return F.trim(erased)


def clean_text_line_aware(text: Column) -> Column:
    """Variant that drops page-number and chapter-heading lines before collapsing.

    Lines made of digits only, and lines starting with 'Chapter N', are removed
    one by one, so a heading no longer erases the rest of its page.
    """
    no_lines = F.regexp_replace(
        F.coalesce(text, F.lit("")), r"(?m)^(?:[ \t]*\p{Nd}+[ \t]*|Chapter \p{Nd}[^\n]*)$", ""
    )
    return F.trim(F.regexp_replace(no_lines, WHITESPACE_RUN, " "))


def text_preview(text: Column, n: int = 100, always: bool = False) -> Column:
    """The first ``n`` code points, then '...' when cut (or always, if asked)."""
    cut = F.length(text) > F.lit(n)
    marker = F.lit("...") if always else F.when(cut, F.lit("...")).otherwise(F.lit(""))
    return F.concat(F.substring(text, 1, n), marker)


def tokens(text: Column) -> Column:
    """All tokens of the lower-cased text, in order (stop words included)."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN), 0)


def is_stop_word(token: Column) -> Column:
    return token.isin(*STOP_WORDS)


def stem(token: Column) -> Column:
    """The lexeme of one non-stop token.

    All rewrites start from one of four final letters, so other tokens skip them.
    """
    out = token
    for pattern, repl in STEM_RULES:
        out = F.regexp_replace(out, pattern, repl)
    return F.when((F.length(token) > 3) & F.right(token, F.lit(1)).isin("s", "d", "g", "y"), out).otherwise(token)


def _positioned(text: Column) -> Column:
    """array<struct<tok, pos>> of the non-stop tokens with their 1-based positions."""
    numbered = F.transform(tokens(text), lambda t, i: F.struct(t.alias("tok"), (i + 1).alias("pos")))
    return F.filter(numbered, lambda p: ~is_stop_word(p["tok"]))


def lexeme_positions(text: Column) -> Column:
    """array<struct<lexeme, pos>> of every non-stop token, in text order."""
    return F.transform(
        _positioned(text), lambda p: F.struct(stem(p["tok"]).alias("lexeme"), p["pos"].alias("pos"))
    )


def token_stream(df: DataFrame, text_col: str = "text", keep_empty: bool = False) -> DataFrame:
    """The other columns of ``df`` plus ``pos`` and ``lexeme``, one row per non-stop token.

    Tokens are exploded by a generator, so stop-word removal and the suffix
    rewrites run as ordinary code-generated expressions once per token.  With
    ``keep_empty`` a row without lexemes still yields one row with NULL
    ``lexeme`` (and a stop word keeps its row with NULL ``lexeme``), so
    per-row aggregates can give such rows an empty list.
    """
    keep = [c for c in df.columns if c != text_col]
    exploded = df.select(*keep, F.posexplode_outer(tokens(F.col(text_col))).alias("_p", "_tok"))
    tok = F.col("_tok")
    lexeme = F.when(tok.isNotNull() & ~is_stop_word(tok), stem(tok))
    out = exploded.select(*keep, (F.col("_p") + 1).cast("int").alias("pos"), lexeme.alias("lexeme"))
    return out if keep_empty else out.where(F.col("lexeme").isNotNull())


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` evaluated once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def text_vector(text: Column) -> Column:
    """The distinct lexemes of ``text``, sorted by code point, with ascending positions; [] without any.

    The sorted tokens are cut where the lexeme changes, so each row is finished
    where it is read and no text is shuffled.
    """

    def cut(found: Column) -> Column:
        places = F.when(F.size(found) > 0, F.sequence(F.lit(0), F.size(found) - 1)).otherwise(F.array().cast("array<int>"))
        starts = F.filter(places, lambda i: (i == 0) | (F.get(found, i)["lexeme"] != F.get(found, i - 1)["lexeme"]))
        return _bind(starts, lambda first: F.transform(first, lambda start, i: entry(found, start, F.get(first, i + 1))))

    def entry(found: Column, start: Column, end: Column) -> Column:
        run = F.slice(found, start + 1, F.coalesce(end, F.size(found)) - start)
        return F.struct(F.get(found, start)["lexeme"].alias("lexeme"), F.transform(run, lambda p: p["pos"]).alias("positions"))

    return _bind(F.array_sort(lexeme_positions(text)), cut).cast(LEXEME_TYPE)


def lexemes(text: Column) -> Column:
    """The sorted set of lexemes of ``text`` (no positions)."""
    return F.array_sort(F.array_distinct(F.transform(lexeme_positions(text), lambda p: p["lexeme"])))


def query_terms(search_text: Column) -> Column:
    """Distinct lexemes of a plain-text query, sorted; [] for NULL or stop words only."""
    return lexemes(search_text)


def term_prefixes(terms: list[str]) -> list[str]:
    """Prefixes that every token stemming to one of ``terms`` must start with.

    A rewrite only cuts a suffix or turns a final 'y' into 'i', so a token whose
    lexeme is ``t`` always starts with ``t`` minus its last character.
    """
    return sorted({t[:-1] if len(t) > 1 else t for t in terms})


def query_positions(text: Column, terms: list[str]) -> Column:
    """array<struct<lexeme, pos>> of the tokens of ``text`` whose lexeme is a query term.

    Only tokens that start with a term prefix are stemmed, which skips almost all
    of the regex work on long chunks.
    """
    prefixes = term_prefixes(terms)
    candidates = F.filter(
        _positioned(text),
        lambda p: F.exists(F.array(*[F.lit(x) for x in prefixes]), lambda pre: F.startswith(p["tok"], pre)),
    )
    lexed = F.transform(candidates, lambda p: F.struct(stem(p["tok"]).alias("lexeme"), p["pos"].alias("pos")))
    return F.filter(lexed, lambda p: p["lexeme"].isin(*terms))


def may_hold_any(text: Column, terms: list[str]) -> Column:
    """Cheap test: the lower-cased text contains some term prefix."""
    low = F.lower(text)
    conds = [F.instr(low, pre) > 0 for pre in term_prefixes(terms)]
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def may_hold_all(text: Column, terms: list[str]) -> Column:
    """Cheap test: the lower-cased text contains every term prefix."""
    low = F.lower(text)
    conds = [F.instr(low, pre) > 0 for pre in term_prefixes(terms)]
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out
