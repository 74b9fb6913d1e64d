"""Labelled PII training sentences for users without their own. All values are synthetic.

In a template, `#` is any digit, `%` a digit from 2 to 9, `?` a letter and `~` a hexadecimal digit.
A trailing `!` is a valid Luhn check digit and a trailing `^` an invalid one.
"""

import json
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, from_json, inline, lit

from linesift.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    UNITS,
    luhn_remainder,
)

# Labelled as PII unless the context indicates otherwise.
_PII_TEMPLATES = {
    "email": "????@?????.com|???.?????##@????.org|é??.##@????#.???.net|??ü??@ñ???.de"
    "|???? @ ????.com|???? [at] ????? [dot] com|???.???(at)????.org|???? at ????? dot net"
    "|???##{at}???{dot}io",
    "ip": "1##.##.#.1##|%#.1##.%#.#|1##[.]%#[.]#[.]1##|%#.#.1##[.]%#|2001:db8:~~~~::~~~"
    "|fe80::~~~~:~~~~:~~~~:~~~~|2~~~:~~~~:~~~:~~~~:~~:~~~~:~~~~:~~~~",
    "card": "4##############!|5##############!|6011###########!|37############!|4###########!"
    "|4### #### #### ###!|5###-####-####-###!|4###.####.####.###!|34## ###### ####!"
    "|2%## #### #### ###!|36##-######-###!",
    "phone": "+1 (###) ###-####|+1 ### ### ####|+%#-###-###-####|(%##) ###-####|%##-###-####"
    "|%##.###.####|%## ### ####|0%# #### ####|0% ## ## ## ##|(0%#) #######|0%##/#######"
    "|00%# ## #######",
}
# Labelled as phone numbers only when preceded by a phone keyword.
_AMBIGUOUS_TEMPLATES = "%#########|0##########|%##-####|%## ### ###|%#######"
# Never labelled as PII.
_NON_PII_TEMPLATES = (
    "????@2x.png|???@#.##.#|???? at ?????.com|9##.%##.##.3##|1#:##:##|~~:~~:~~:~~:~~:~~|#.#.#.#.#"
    "|4##############^|%##############^|1##############^|%### #### #### ###^|%#############^"
    "|%###########^|%###-####-####-###^|1############|978##########|978-#-###-#####-#"
    "|20##-0%-1#|1#.0%.19##|1#/0%/20##|20##-0%-2# 1#:##|19##-20##|19## 19## 20##|% ### ###"
    "|%#.###.###|%.#######|%####.##|$%#######|??%#########|%#########??|/%##-###-####/???"
    "|%#####|%####################|%############### %###############"
)


def _patterns() -> list[dict]:
    """Pair each template with each group of contexts and the resulting PII kind, if any."""
    neutral = [
        ("??? ????? ", " ???? ??."),
        ("", ""),
        ("?????, ", ". ????"),
        ("?? (", ") ???"),
    ]
    neutral += [
        ("???? | ", " | ???"),
        ("????.\n", "\n???"),
        ("%############### ", ", ???"),
    ]
    neutral += [
        ("????? at ", " ???"),
        ("??? ", " %############### ??"),
        ("?? ", " %#.%#.9##.%# ???"),
    ]
    non_pii = [(f"??? {keyword} ", " ????") for keyword in NON_PII_KEYWORDS.split()]
    non_pii += [("???? ", f" {unit} ???") for unit in UNITS.split()]

    def build_contexts(kind: str) -> list[tuple[str, str]]:
        pairs = product(CONTEXT_KEYWORDS[kind].split(), (": ", " ", " ?? ?? "))
        return [(f"???? {keyword}{separator}", " ???") for keyword, separator in pairs]

    cases = [
        (_AMBIGUOUS_TEMPLATES, build_contexts("phone"), "phone"),
        (_AMBIGUOUS_TEMPLATES, neutral + non_pii, None),
    ]
    cases += [
        (_NON_PII_TEMPLATES, neutral, None),
        (_NON_PII_TEMPLATES, non_pii + build_contexts("card"), None),
    ]
    for kind, templates in _PII_TEMPLATES.items():
        non_pii_context_label = kind if kind == "email" else None
        cases += [(templates, neutral, kind), (templates, build_contexts(kind), kind)]
        cases += [(templates, non_pii, non_pii_context_label)]
    return [
        {"format": template, "contexts": contexts, "kind": kind}
        for templates, contexts, kind in cases
        for template in templates.split("|")
    ]


def _fill_template(template: str) -> str:
    alphabets = {
        "#": "0123456789",
        "%": "23456789",
        "?": "aeghiklmnorstu",
        "~": "0123456789abcdef",
    }
    when_clauses = " ".join(
        f"WHEN '{placeholder}' THEN substr('{chars}', 1 + pmod(hash(id, i, {template}), {len(chars)}), 1)"
        for placeholder, chars in alphabets.items()
    )
    return f"array_join(transform(split({template}, ''), (c, i) -> CASE c {when_clauses} ELSE c END), '')"


def generate_synthetic_examples(
    spark: SparkSession, count: int = 8000, first: int = 0
) -> DataFrame:
    """Generate `count` labelled sentences as text and `spans`.

    Rows are seeded by consecutive ids from `first`, so disjoint ranges are sampled independently.
    """
    patterns = _patterns()
    schema = "array<struct<format string, contexts array<array<string>>, kind string>>"
    pattern = from_json(lit(json.dumps(patterns)), schema)[col("id") % len(patterns)]
    df = spark.range(first, first + count, 1, 2).select("id", inline(array(pattern)))
    df = df.withColumn("context", expr("contexts[pmod(hash(id), size(contexts))]"))
    df = df.selectExpr(
        "kind",
        f"{_fill_template('context[0]')} AS before",
        f"{_fill_template('format')} AS value",
        f"{_fill_template('context[1]')} AS after",
    )
    remainder = luhn_remainder("concat(regexp_replace(value, '[^0-9]', ''), '0')")
    check_digits = f"concat((10 - {remainder}) % 10, (13 - {remainder}) % 10)"
    df = df.withColumn("value", expr(f"translate(value, '!^', {check_digits})"))
    span = "named_struct('kind', kind, 'start', length(before), 'end', length(before || value))"
    return df.selectExpr(
        "before || value || after AS text",
        f"IF(kind IS NULL, array(), array({span})) AS spans",
    )
