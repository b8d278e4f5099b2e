"""Replacing personal data in texts by pseudonyms of the same format.

Numbers and dates are first validated (card numbers by their check digit, bank
accounts by their remainder of 97, addresses by their octets, dates by the
calendar) and then permuted within their format by a Feistel network whose
rounds are keyed digests. A permutation gives different values different
pseudonyms and equal values equal ones, so records stay linked across
documents; check digits are computed anew, so pseudonyms stay valid. E-mail
addresses, access keys, passwords and tokens become keyed digests.

Digits can run on from one number into the next, as from a card number into its
security code. Where such a run isn't valid as a whole, the card numbers in it
are looked for in the groups in which they are printed, and the text around
them is searched as usual.

All of it is column expressions. Text outside the matches stays as it is.

Defined cases: a null text stays null with nothing replaced; numbers that fail
their validation stay; a date that can be read with the day or the month first has
the day first; other columns pass through unchanged.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.tables import table_path

ROUNDS = 8
#: Dates are permuted within blocks of this many days (a little under 100 years).
DATE_HALVES = (182, 200)

#: What each kind of value looks like, tried in this order where a word begins.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "secret": r"AKIA[0-9A-Z]{16}(?![0-9A-Za-z])|(?:password|passwd|secret|api_key|token) ?[=:] ?\"?[0-9A-Za-z_+/-]{8,}\"?",
    "ip": r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9-])|[0-9]{4}/[0-9]{2}/[0-9]{2}(?![0-9/])"
            r"|[0-9]{2}(?:/[0-9]{2}/|\.[0-9]{2}\.|-[0-9]{2}-)[0-9]{4}(?![0-9/-]|\.[0-9])",
    "national_id": r"[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "phone": r"(?:\+[0-9]{1,3}[ .-]?)?\([0-9]{2,4}\) ?[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])"
             r"|\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){3,4}(?![0-9]|[ -][0-9]{4}[ -][0-9]{4}[ -][0-9]{4}(?![0-9]|[ -][0-9]{4}(?![0-9]))"
             r"|[ -][0-9]{6}[ -][0-9]{4,5}(?![0-9]))|[0-9]{3}-[0-9]{3}-[0-9]{4}(?![0-9-])",
    "card": r"[0-9](?:[ -]?[0-9]){12,18}(?![0-9A-Za-z])",
    "iban": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![0-9A-Za-z])",
}
#: Only where one of these characters stands can a value begin.
_BEGIN = r"(?<![0-9A-Za-z._%+@-])"
PATTERN = _BEGIN + "(?:" + "|".join(PATTERNS.values()) + ")"
#: Card and account numbers as far as their characters go on. Java repeats a group without recursion only if it
#: never gives back what it took (the last +), so each part says itself that no letter may follow.
_LONG = {
    "card": r"(?=[0-9](?:[ -]?[0-9]){12})[0-9]++(?![A-Za-z])(?:[ -][0-9]++(?![A-Za-z]))*+",
    "iban": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}(?![a-z])){2,}+(?: ?[A-Z0-9]{1,3})?(?![0-9A-Za-z])",
}
_RUNS = _BEGIN + "(?:" + "|".join((PATTERNS | _LONG).values()) + ")"
#: The groups in which card numbers are printed.
CARD_GROUPS = [r"[0-9]{13,19}", r"[0-9]{4}(?:[ -][0-9]{4}){3}", r"[0-9]{4}(?:[ -][0-9]{4}){3}[ -][0-9]{1,3}",
               r"[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}", r"[0-9]{4}[ -][0-9]{5}[ -][0-9]{6}", r"[0-9]{4}(?:[ -][0-9]{3}){3}",
               r"[0-9]{8}[ -][0-9]{8}", r"[0-9]{6}[ -][0-9]{13}"]


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _check_sum(digits: str) -> str:
    """The sum of a number whose every second digit from the right counts double."""
    digit = f"CAST(substr({digits}, i, 1) AS INT)"
    return (f"aggregate(sequence(1, length({digits})), 0, (t, i) -> t + if((length({digits}) - i) % 2 = 1, "
            f"2 * {digit} - if({digit} > 4, 9, 0), {digit}))")


def _remainder(account: str) -> str:
    """An account number's remainder of 97, its first four characters read last and letters as 10 to 35."""
    moved = f"concat(substr({account}, 5), substr({account}, 1, 4))"
    value = f"CAST(conv(substr({moved}, i, 1), 36, 10) AS INT)"
    return (f"aggregate(sequence(1, length({account})), 0, (t, i) -> "
            f"(t * if({value} > 9, 100, 10) + {value}) % 97)")


def _cards_in_runs() -> str:
    """The valid card numbers in those runs of ``text`` that aren't valid as a whole.

    Those that begin like a payment card go first: a few digits of the number before and most of a card can be valid
    by chance. After an account number, only what follows a valid one counts.
    """
    groups = ", ".join(f"regexp_extract_all(m, {_quoted(f'(?<![0-9A-Za-z])(?=({g})(?![0-9A-Za-z]))')}, 1)" for g in CARD_GROUPS)
    digits = "regexp_replace({}, '[^0-9]', '')"
    valid = f"filter(concat({groups}), c -> {_check_sum(digits.format('c'))} % 10 = 0)"
    likely = f"transform(array({valid}), v -> if(exists(v, c -> c RLIKE '^[2-6]'), filter(v, c -> c RLIKE '^[2-6]'), v))[0]"
    # An account number has at most 34 characters, so a card right after it ends within the first 80.
    account, before = "replace(left(m, 80), ' ', '')", "replace(left(m, instr(left(m, 80), c) - 1), ' ', '')"
    return f"""flatten(transform(regexp_extract_all(text, {_quoted(_RUNS)}, 0), m -> CASE {_kind()}
      WHEN 'card' THEN if(length({digits.format('m')}) < 20 AND {_check_sum(digits.format('m'))} % 10 = 0, array(), {likely})
      WHEN 'iban' THEN if(length(m) < 80 AND length({account}) <= 34 AND {_remainder(account)} = 1, array(),
                          filter({valid}, c -> length({before}) BETWEEN 15 AND 34 AND {_remainder(before)} = 1))
      ELSE array() END))"""


def _filled(pattern: str, digits: str) -> str:
    """``pattern`` with its digits replaced one after another."""
    return (f"array_join(transform(sequence(1, length({pattern})), i -> if(substr({pattern}, i, 1) BETWEEN '0' AND '9', "
            f"substr({digits}, length(regexp_replace(substr({pattern}, 1, i), '[^0-9]', '')), 1), "
            f"substr({pattern}, i, 1))), '')")


def _kind() -> str:
    tests = {
        "email": "m LIKE '%@%'",
        "secret": "m RLIKE '^(AKIA|[a-z])'",
        "ip": r"m RLIKE '^[0-9]+([.][0-9]+){3}$'",
        "date": "m RLIKE '^([0-9]{4}[/-][0-9]{2}[/-][0-9]{2}|[0-9]{2}[/.-][0-9]{2}[/.-][0-9]{4})$'",
        "iban": "m RLIKE '^[A-Z]'",
        "national_id": "m RLIKE '^[0-9]{3}-[0-9]{2}-[0-9]{4}$'",
        "phone": "m RLIKE '^([+(]|[0-9]{3}-[0-9]{3}-[0-9]{4}$)'",
    }
    return "CASE " + " ".join(f"WHEN {test} THEN '{kind}'" for kind, test in tests.items()) + " ELSE 'card' END"


#: How dates are read, once their parts are joined by hyphens. The month comes first only where it can't be the day.
DATE_FORMATS = ("yyyy-MM-dd", "dd-MM-yyyy", "MM-dd-yyyy")


def _date(text: str, value: str) -> str:
    """``value`` for the first format in which ``text`` is a date; ``{day}`` and ``{format}`` in it stand for both."""
    days = {f: f"try_to_timestamp(translate({text}, '/.', '--'), '{f}')" for f in DATE_FORMATS}
    return "CASE " + " ".join(f"WHEN {day} IS NOT NULL THEN {value.format(day=day, format=f)}" for f, day in days.items()) + " END"


#: The part of a value that is permuted, as digits; null where the value isn't valid.
_BODY = f"""CASE x.kind
  WHEN 'ip' THEN if(forall(split(x.m, '[.]'), o -> CAST(o AS INT) < 256), x.m, NULL)
  WHEN 'date' THEN {_date('x.m', 'CAST(unix_date(CAST({day} AS DATE)) AS STRING)')}
  WHEN 'iban' THEN if({_remainder("replace(x.m, ' ', '')")} = 1, regexp_replace(substr(x.m, 5), '[^0-9]', ''), NULL)
  WHEN 'card' THEN if({_check_sum('x.d')} % 10 = 0, left(x.d, length(x.d) - 1), NULL)
  WHEN 'phone' THEN regexp_replace(regexp_replace(x.m, '^[+][0-9]{{1,3}}(?=[ .(-])', ''), '[^0-9]', '')
  WHEN 'national_id' THEN x.d END"""

_SPAN = DATE_HALVES[0] * DATE_HALVES[1]
_OCTET = "CAST(split(x.body, '[.]')[{}] AS BIGINT)"
_TEN = "CAST(rpad('1', 1 + {}, '0') AS BIGINT)"
#: The two halves of a body and how many values each can take.
_HALVES = f"""CASE x.kind
  WHEN 'ip' THEN array({_OCTET.format(0)} * 256 + {_OCTET.format(1)}, {_OCTET.format(2)} * 256 + {_OCTET.format(3)},
                       65536L, 65536L)
  WHEN 'date' THEN array(pmod(CAST(x.body AS BIGINT), {_SPAN}) div {DATE_HALVES[1]},
                         pmod(CAST(x.body AS BIGINT), {_SPAN}) % {DATE_HALVES[1]}, {DATE_HALVES[0]}L, {DATE_HALVES[1]}L)
  ELSE array(CAST(left(x.body, length(x.body) div 2) AS BIGINT),
             CAST(substr(x.body, length(x.body) div 2 + 1) AS BIGINT),
             {_TEN.format('length(x.body) div 2')}, {_TEN.format('(length(x.body) + 1) div 2')}) END"""


def _rounds(key: str) -> str:
    digest = f"sha2(concat_ws(':', {key}, x.kind, length(x.body) * int(x.kind <> 'date' AND x.kind <> 'ip'), i, s[1]), 256)"
    return (f"aggregate(sequence(1, {ROUNDS}), x.halves, (s, i) -> array(s[1], "
            f"pmod(s[0] + CAST(conv(left({digest}, 15), 16, 10) AS BIGINT) % s[2], s[2]), s[3], s[2]))")


_NEW_DIGITS = ("concat(lpad(CAST(x.new[0] AS STRING), length(x.body) div 2, '0'), "
               "lpad(CAST(x.new[1] AS STRING), (length(x.body) + 1) div 2, '0'))")
_NEW_DATE = (f"date_from_unix_date(CAST(CAST(x.body AS BIGINT) - pmod(CAST(x.body AS BIGINT), {_SPAN}) + "
             f"x.new[0] * {DATE_HALVES[1]} + x.new[1] AS INT))")
_NEW_DATE_TEXT = f"date_format({_NEW_DATE}, '{{format}}')"
_ACCOUNT = _filled("substr(x.m, 5)", _NEW_DIGITS)


def _render(key: str) -> str:
    digest = f"sha2(concat_ws(':', {key}, x.kind, lower(x.m)), 256)"
    value = r"regexp_extract(x.m, '([0-9A-Za-z_+/-]+)\"?$', 1)"
    secret = f"sha2(concat_ws(':', {key}, {value}), 256)"
    bare = f"replace(concat(left(x.m, 2), '00', {_ACCOUNT}), ' ', '')"
    return f"""CASE
  WHEN x.kind = 'email' THEN concat('user', left({digest}, 12), '@example.org')
  WHEN x.m LIKE 'AKIA%' AND x.kind = 'secret' THEN concat('KEY-', upper(left({secret}, 16)))
  WHEN x.kind = 'secret' THEN concat(regexp_extract(x.m, '^([a-z_]+ ?[=:] ?\\"?)', 1), left({secret}, 16),
                                     if(right(x.m, 1) = '\\"', '\\"', ''))
  WHEN x.body IS NULL THEN x.m
  WHEN x.kind = 'ip' THEN concat_ws('.', x.new[0] div 256, x.new[0] % 256, x.new[1] div 256, x.new[1] % 256)
  WHEN x.kind = 'date' THEN replace({_date('x.m', _NEW_DATE_TEXT)}, '-', regexp_extract(x.m, '[^0-9]', 0))
  WHEN x.kind = 'iban' THEN concat(left(x.m, 2), lpad(CAST(98 - {_remainder(bare)} AS STRING), 2, '0'), {_ACCOUNT})
  WHEN x.kind = 'card' THEN {_filled('x.m', f"concat({_NEW_DIGITS}, pmod(-{_check_sum(f'concat({_NEW_DIGITS}, 0)')}, 10))")}
  WHEN x.kind = 'phone' AND x.m RLIKE '^[+][0-9]{{1,3}}[ .(-]' THEN concat(regexp_extract(x.m, '^([+][0-9]{{1,3}})', 1),
       {_filled("regexp_replace(x.m, '^[+][0-9]{1,3}', '')", _NEW_DIGITS)})
  ELSE {_filled('x.m', _NEW_DIGITS)} END"""


def pseudonymise(docs: DataFrame, key: str | None = None) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced under ``key``, and the column ``replaced``:
    the kinds of the values that were found, in order.

    Whoever has the key can undo the permutations. It travels as data, so that plans and event logs don't show
    it. Without one, a new random key is used and forgotten: values then stay linked within this result only.
    """
    pattern = _quoted(PATTERN)
    names = [c for c in docs.columns if c not in ("text", "replaced")]
    keep = [f"`{c}`" for c in names] + ["`_key`"]
    secret = docs.sparkSession.createDataFrame([(key or secrets.token_hex(32),)], "secret string")
    docs_with_key = docs.withColumn("_key", secret.scalar())

    def grown(**fields: str) -> str:
        return ", ".join(f"'{k}', {v}" for k, v in fields.items())

    step = docs_with_key.selectExpr(*keep, "CAST(text AS STRING) AS text").selectExpr(
        *keep, "text", f"if(text RLIKE '[0-9](?:[ -]?[0-9]){{12}}', {_cards_in_runs()}, array()) AS `_cards`")
    keep.append("`_cut`")
    step = step.selectExpr(*keep[:-1], "text", "if(size(`_cards`) > 0, concat('(?<![0-9A-Za-z._%+@])(?:', "
                                               "array_join(`_cards`, '|'), ')(?![0-9A-Za-z])'), NULL) AS `_cut`")
    around = f"transform(split(text, `_cut`, -1), t -> regexp_extract_all(t, {pattern}, 0))"
    step = step.selectExpr(*keep, "text", f"""CASE
      WHEN `_cut` IS NOT NULL THEN flatten(zip_with({around}, regexp_extract_all(text, `_cut`, 0),
                                                    (t, c) -> if(c IS NULL, t, array_append(t, c))))
      WHEN text RLIKE '[0-9@=:]' THEN regexp_extract_all(text, {pattern}, 0) ELSE array() END AS `_found`""")
    step = step.selectExpr(*keep, "text", f"transform(`_found`, m -> named_struct('m', m, 'kind', {_kind()}, "
                                          "'d', regexp_replace(m, '[^0-9]', ''))) AS `_found`")
    old = {"m": "x.m", "kind": "x.kind"}
    for name, value in (("body", _BODY), ("halves", f"if(x.body IS NULL, NULL, {_HALVES})"), ("new", _rounds("`_key`"))):
        fields = old | {name: value}
        step = step.selectExpr(*keep, "text", f"transform(`_found`, x -> named_struct({grown(**fields)})) AS `_found`")
        old |= {name: f"x.{name}"}
    step = step.selectExpr(*keep, "text", f"transform(`_found`, x -> named_struct('m', x.m, 'kind', x.kind, 'new', "
                                          f"{_render('`_key`')})) AS `_found`")
    between = (f"if(`_cut` IS NULL, split(text, {pattern}, -1), "
               f"flatten(transform(split(text, `_cut`, -1), t -> split(t, {pattern}, -1))))")
    joined = (f"array_join(flatten(zip_with({between}, `_found`, "
              "(t, x) -> array(t, coalesce(x.new, '')))), '')")
    return step.selectExpr(*[f"`{c}`" if c != "text" else f"if(size(`_found`) > 0, {joined}, text) AS text"
                             for c in docs.columns if c != "replaced"],
                           "transform(filter(coalesce(`_found`, array()), x -> x.m <> x.new), x -> x.kind) AS replaced")


def documents_with_pseudonyms(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced, and the kinds of what was replaced."""
    return pseudonymise(spark.read.parquet(table_path(data_dir, "documents")), key)
