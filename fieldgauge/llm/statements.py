"""Minimal reference SQL for the corpus queries that SQL can express. The tests run these in DuckDB."""

EXACT_COPIES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY text)
"""

NEAREST_VECTORS_SQL = """
WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place, floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS weight
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, sum(query.weight * other.weight)::BIGINT AS score
    FROM components query JOIN components other USING (place)
    WHERE query.vec_id % 50 = 0 AND query.vec_id != other.vec_id
    GROUP BY ALL)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""

_LOWER_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

# Bitwise CRC-32 of doc_id as a string, since DuckDB has no built-in. 3988292384 is the reflected polynomial.
_ID_CRC32_SQL = """xor(4294967295, list_reduce(
    flatten([[4294967295]] || [[ascii(digit), 0, 0, 0, 0, 0, 0, 0] FOR digit IN string_split(doc_id::VARCHAR, '')]),
    lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384)))"""

# Every language model output column except the model's own score. The end-of-text token is a space, which cannot
# collide with a word.
UNIGRAM_BASELINE_SQL = rf"""
WITH tokens AS (
    SELECT doc_id, {_ID_CRC32_SQL} % 10 = 0 AS held_out,
           unnest(list_append(regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM documents),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""

STRONGEST_COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(string_split_regex({_LOWER_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents),
starts AS (
    SELECT lang, unnest(list_transform(words, lambda word, place: words[place : place + 4])) AS words FROM pieces),
counts AS (
    SELECT lang, words[:size] AS words, count(*) AS f
    FROM (SELECT *, unnest(range(1, len(words) + 1)) AS size FROM starts)
    GROUP BY 1, 2
    HAVING f >= 100),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
candidates AS (SELECT lang, words, array_to_string(words, ' ') AS phrase, f AS a FROM counts WHERE len(words) > 1),
cuts AS (
    SELECT own.*, unnest(range(1, len(own.words))) AS cut
    FROM candidates own ANTI JOIN candidates longer
        ON longer.lang = own.lang AND longer.phrase != own.phrase AND longer.a >= own.a
        AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' ')),
weakest AS (
    SELECT cuts.lang, phrase, a, head.f AS l, rest.f AS r, n,
           (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts
    JOIN totals ON totals.lang = cuts.lang
    JOIN counts head ON head.lang = cuts.lang AND head.words = cuts.words[:cut]
    JOIN counts rest ON rest.lang = cuts.lang AND rest.words = cuts.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, phrase ORDER BY score, cut) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, * EXCLUDE (lang)
FROM weakest
QUALIFY rank <= 2000
"""
