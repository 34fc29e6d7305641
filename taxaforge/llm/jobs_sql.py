"""DuckDB SQL equivalents of the corpus jobs, where expressible in SQL. For small tables only."""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def _ascii_lower_sql(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def _word_ngrams_sql(table: str, key: str, ngram_size: str) -> str:
    """Build a query returning each word n-gram as ``phrase`` and its 1-based start as ``first``."""
    return f"""
    SELECT {key}, width, unnest(firsts) AS first,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN firsts]) AS phrase
    FROM (SELECT *, range(1, len(words) - width + 2) AS firsts
          FROM (SELECT {key}, words, {ngram_size} AS width FROM {table} WHERE len(words) > 0))
    """


RULE_STATISTICS = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS_EXPR} AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), repeated AS (
    FROM ({_word_ngrams_sql("split", "doc_id", "5")})
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest(range(first, first + 5)) AS word FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

_STRIPPED_LINE_EXPR = (
    r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"
)
LINE_DEDUP = f"""
WITH lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents)
), judged AS (
    SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER alike >= 3
              AND doc_id < max(doc_id) OVER alike AS dropped
    FROM (SELECT *, {_ascii_lower_sql(_STRIPPED_LINE_EXPR)} AS key FROM lines)
    WINDOW alike AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""

SUBSTRING_DEDUP = f"""
WITH split AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
repeated AS (
    FROM ({_word_ngrams_sql("split", "doc_id", "50")})
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)
), kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    ANTI JOIN (SELECT doc_id, unnest(range(first, first + 50)) AS place FROM repeated)
        USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

SIMILARITY_COMPONENTS = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, {_WORDS_EXPR} AS words FROM (SELECT doc_id, {_ascii_lower_sql("text")} AS text FROM documents)
), shingles AS (
    SELECT DISTINCT doc_id, phrase FROM ({_word_ngrams_sql("split", "doc_id", "least(len(words), 5)")})
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT one.doc_id AS source, other.doc_id AS target
    FROM sized AS one JOIN sized AS other USING (phrase)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
), reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, target FROM reached JOIN links ON source = other_id
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = reached.doc_id) AS n_shingles,
       min(other_id) AS component_id, doc_id = min(other_id) AS kept
FROM reached GROUP BY doc_id
"""

_NORMALISED_WORDS_EXPR = rf"""regexp_extract_all(
    {_ascii_lower_sql("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""
BENCHMARK_OVERLAP = f"""
WITH items AS (SELECT item_id::VARCHAR AS item_id, {_NORMALISED_WORDS_EXPR} AS words FROM benchmark),
split AS (SELECT doc_id, {_NORMALISED_WORDS_EXPR} AS words FROM documents),
patterns AS ({_word_ngrams_sql("items", "item_id", "least(len(words), 10)")}),
found AS (
    SELECT doc_id, item_id, unnest(range(own.first, own.first + own.width)) AS place
    FROM ({_word_ngrams_sql("split", "doc_id", "unnest((SELECT list(DISTINCT width) FROM patterns))")}) own
    JOIN patterns USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split) LEFT JOIN found USING (doc_id)
GROUP BY doc_id, n_words
"""
