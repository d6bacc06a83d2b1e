"""The tokenizer and both bucket functions written out in DuckDB SQL.

These are building blocks of the reference SQL statements that state what
the token, bucket and scoring jobs return; the jobs themselves use Spark's
tokenizer and hashing stages. MurmurHash3 (x86, 32-bit, seed 42) runs over
the UTF-8 bytes of each distinct token: 4-byte little-endian blocks are
folded with ``list_reduce``; the ``current`` variant mixes the last 1-3
bytes as one little-endian block, the ``legacy`` variant mixes each of them,
sign-extended, as a block of its own. Arithmetic is on UBIGINT modulo 2^32.
"""

from __future__ import annotations

_MASK = "4294967295::UBIGINT"
_MOD = "4294967296::UBIGINT"
# Separators of the tokenizer: space, tab, line feed, vertical tab, form feed, carriage return.
_SEP = r"[ \t\n\x0B\f\r]"


def _u(c: int) -> str:
    return f"{c}::UBIGINT"


def _mul32(a: str, c: int) -> str:
    return f"((({a}) * {_u(c)}) % {_MOD})"


def _rotl(x: str, r: int) -> str:
    return f"(((({x}) << {r}) | (({x}) >> {32 - r})) & {_MASK})"


def _mix_k1(k: str) -> str:
    return _mul32(_rotl(_mul32(k, 0xCC9E2D51), 15), 0x1B873593)


def _mix_h1(h: str, k: str) -> str:
    return f"(({_rotl(f'xor({h}, {k})', 13)}) * {_u(5)} + {_u(0xE6546B64)}) % {_MOD}"


def _signed_bucket(h: str, n: int) -> str:
    signed = f"(CAST({h} AS BIGINT) - CASE WHEN {h} >= 2147483648 THEN 4294967296 ELSE 0 END)"
    return f"CAST((({signed} % {n}) + {n}) % {n} AS INTEGER)"


def tokens_sql(text: str) -> str:
    """SQL list of the tokens of the string expression ``text`` (NULL as empty)."""
    low = f"lower(coalesce({text}, ''))"
    trimmed = f"regexp_replace({low}, '{_SEP}+$', '')"
    return (f"CASE WHEN {low} = '' THEN [''] WHEN {trimmed} = '' THEN []::VARCHAR[] "
            f"ELSE regexp_split_to_array({trimmed}, '{_SEP}') END")


def token_rows_cte(name: str, source: str) -> str:
    """CTE ``name(msg_id, pos, token)`` from a relation ``source(msg_id, body)``."""
    return f"""{name} AS (
  SELECT msg_id, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS pos, unnest(w) AS token
  FROM (SELECT msg_id, {tokens_sql('body')} AS w FROM {source})
)"""


def buckets_cte(name: str, tokens: str, n: int = 3000) -> str:
    """CTEs ending in ``name(token, bucket_current, bucket_legacy)`` for the
    distinct tokens of relation ``tokens(token)``."""
    tail_block = ("list_reduce(list_transform(range(0, len(tail)), lambda s: tail[s + 1] << (8 * s)), "
                  "lambda a, b: a | b, 0::UBIGINT)")
    return f"""{name}_hx AS (
  SELECT token, hex(encode(token)) AS hx, octet_length(encode(token)) AS len
  FROM (SELECT DISTINCT token FROM {tokens})
), {name}_blk AS (
  SELECT token, len,
    list_transform(range(0, len // 4), lambda i:
      CAST(('0x' || substr(hx, 8*i+7, 2) || substr(hx, 8*i+5, 2) || substr(hx, 8*i+3, 2)
            || substr(hx, 8*i+1, 2)) AS UBIGINT)) AS blk,
    list_transform(range(len // 4 * 4, len), lambda j: CAST(('0x' || substr(hx, 2*j+1, 2)) AS UBIGINT)) AS tail
  FROM {name}_hx
), {name}_body AS (
  SELECT token, len, tail, list_reduce(blk, lambda h, k: {_mix_h1('h', _mix_k1('k'))}, 42::UBIGINT) AS h0
  FROM {name}_blk
), {name}_tail AS (
  SELECT token, len, xor(h0, {_mix_k1(tail_block)}) AS hc,
    list_reduce(list_transform(tail, lambda b: CASE WHEN b >= 128 THEN b + 4294967040::UBIGINT ELSE b END),
                lambda h, k: {_mix_h1('h', _mix_k1('k'))}, h0) AS hl
  FROM {name}_body
), {name}_f1 AS (
  SELECT token, xor(hc, len::UBIGINT) AS c, xor(hl, len::UBIGINT) AS l FROM {name}_tail
), {name}_f2 AS (
  SELECT token, {_mul32('xor(c, c >> 16)', 0x85EBCA6B)} AS c, {_mul32('xor(l, l >> 16)', 0x85EBCA6B)} AS l
  FROM {name}_f1
), {name}_f3 AS (
  SELECT token, {_mul32('xor(c, c >> 13)', 0xC2B2AE35)} AS c, {_mul32('xor(l, l >> 13)', 0xC2B2AE35)} AS l
  FROM {name}_f2
), {name} AS (
  SELECT token, {_signed_bucket('xor(c, c >> 16)', n)} AS bucket_current,
         {_signed_bucket('xor(l, l >> 16)', n)} AS bucket_legacy
  FROM {name}_f3
)"""
