"""Language version and framework parsed from the free-text platform string.

Each accepted driver belongs to a rule family (the ``rule`` column of the
driver allowlist).  The family decides how the platform text is split and
which token holds the language runtime version or the framework.  Every rule
is a native column expression, so parsing runs inside whole-stage codegen and
never raises: a missing token marks the row ``error`` and leaves all parsed
fields NULL, as if the parse had not happened.

Tokens are 0-based.  Splits keep empty tokens, so ``"a|"`` has two tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rule families, as named in the allowlist's ``rule`` column.
PYTHON, NODE, GO, JAVA, SCALA, RUBY, PERL, CSHARP = (
    "python", "node", "go", "java", "scala", "ruby", "perl", "csharp")
RULES = (PYTHON, NODE, GO, JAVA, SCALA, RUBY, PERL, CSHARP)

# Python: interpreter release-level suffix dropped from token 0: ".final." or
# ".candidate." followed by one decimal digit (any Unicode decimal digit).
PYTHON_RELEASE_SUFFIX = r"\.(final|candidate)\.\p{Nd}"
# Node: the prefix removed before taking the text up to the first comma.
NODE_PREFIX = "Node.js v"
# Go: every occurrence of this text is removed.
GO_TOKEN = "go"
# Ruby: an object mapper named in the first token.
RUBY_MAPPER = "mongoid"
# Perl: every occurrence of this letter is removed from the version token.
PERL_VERSION_MARK = "v"
# C#: an optional non-newline character, then one or more runs of ASCII
# letters each followed by one space (the runtime name, e.g. "Mono ").
# (?d) makes "." stop only at "\n"; the possessive "++" avoids deep
# backtracking recursion on very long strings and matches the same text.
CSHARP_NAME = r"(?d).?(?:[a-zA-Z]+ )++"

STATUS_NO_PLATFORM = "no_platform"
STATUS_NO_PARSER = "no_parser"
STATUS_ERROR = "error"
STATUS_PARSED = "parsed"

FIELDS = ("lver", "lver_java", "lver_scala", "fr", "fr_name", "fr_version")


def _tokens(p: Column, separator_regex: str) -> Column:
    return F.split(p, separator_regex, -1)


def _rule_outputs(p: Column) -> dict[str, tuple[Column, dict[str, Column]]]:
    """Per rule: (error condition, parsed fields)."""
    false = F.lit(False)

    py = _tokens(p, r"\|")
    python = (false, {
        "lver": F.replace(F.regexp_replace(F.get(py, 0), PYTHON_RELEASE_SUFFIX, ""), F.lit(" "), F.lit("")),
        "fr": F.when(F.size(py) > 1, F.replace(F.get(py, 1), F.lit(" "), F.lit(""))),
    })

    node = (false, {
        "lver": F.substring_index(F.replace(p, F.lit(NODE_PREFIX), F.lit("")), ",", 1),
    })

    go = (false, {"lver": F.replace(p, F.lit(GO_TOKEN), F.lit(""))})

    jt = _tokens(p, "/")
    java = (F.size(jt) < 3, {"lver": F.get(jt, 2)})

    st = _tokens(p, "[|/]")
    scala = (F.size(st) < 5, {"lver_java": F.get(st, 2), "lver_scala": F.get(st, 4)})

    rt = _tokens(p, ",")
    has_mapper = p.contains(RUBY_MAPPER)
    ruby = (has_mapper & (F.size(rt) < 2), {
        "fr": F.when(has_mapper, F.get(rt, 0)),
        "lver": F.get(rt, F.when(has_mapper, 1).otherwise(0)),
    })

    pt = _tokens(p, " ")
    perl = (F.size(pt) < 2, {"lver": F.replace(F.get(pt, 1), F.lit(PERL_VERSION_MARK), F.lit(""))})

    name = F.regexp_substr(p, F.lit(CSHARP_NAME))
    csharp = (name.isNull(), {
        "fr_name": F.rtrim(name),
        "fr_version": F.get(_tokens(F.regexp_replace(p, CSHARP_NAME, ""), " "), 0),
    })

    return {PYTHON: python, NODE: node, GO: go, JAVA: java, SCALA: scala,
            RUBY: ruby, PERL: perl, CSHARP: csharp}


def platform_columns(rule: Column, p: Column) -> dict[str, Column]:
    """The six parsed fields and ``parse_status`` for rule family ``rule``.

    ``parse_status`` is ``no_platform`` when ``p`` is NULL, ``no_parser`` when
    the driver has no (known) rule, ``error`` when a needed token is missing,
    else ``parsed``.  Only ``parsed`` rows carry values.
    """
    outputs = _rule_outputs(p)

    error = F.lit(False)
    for name, (err, _) in outputs.items():
        error = F.when(rule == name, err).otherwise(error)

    status = (F.when(p.isNull(), F.lit(STATUS_NO_PLATFORM))
              .when(rule.isNull() | ~rule.isin(*RULES), F.lit(STATUS_NO_PARSER))
              .when(error, F.lit(STATUS_ERROR))
              .otherwise(F.lit(STATUS_PARSED)))

    parsed = status == F.lit(STATUS_PARSED)
    result: dict[str, Column] = {}
    for field in FIELDS:
        value = F.lit(None).cast("string")
        for name, (_, fields) in outputs.items():
            if field in fields:
                value = F.when(rule == name, fields[field]).otherwise(value)
        result[field] = F.when(parsed, value)
    result["parse_status"] = status
    return result
