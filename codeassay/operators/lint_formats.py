"""Lint rules for format strings: ``%`` templates, ``str.format`` templates and f-strings.

The arguments a template expects are compared with the arguments supplied where it is used.
Positional arguments are keyed by their index, and named ones by their name with a leading ``=``.
"""

from functools import partial, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from codeassay.functions.arrays import count_where, let, record
from codeassay.operators.excerpts import first_child, children, count_starred
from codeassay.operators.findings import Rule

# The mapping key of a printf-style conversion, which may contain nested parentheses.
_MAPPING_KEY_PATTERN = reduce(
    lambda inner, _: rf"\((?:[^()]++|{inner})*+\)", range(16), r"\([^()]*+\)"
)
# Key, flags, width, precision, length modifier and type. An unknown type is matched but invalid.
_CONVERSION_PATTERN = (
    rf"(?s)%({_MAPPING_KEY_PATTERN})?[#0 +-]*+(\*|\d*+)(?:\.(\*|\d*+))?[hlL]?(.?)"
)
_CONVERSION_TYPES = list("diouxXeEfFgGcrsa")

# The grammar of a replacement field. Fields nest one level deep, in the format specification.
_NAME_CHAR_PATTERN = r"[^{}!:.\[]"
_FIELD_START_PATTERN = (
    rf"\{{({_NAME_CHAR_PATTERN}*+)(?:\.{_NAME_CHAR_PATTERN}++|\[[^\]]++\])*+"
)
_NESTED_FIELD_PATTERN = rf"{_FIELD_START_PATTERN}(?:![rsa])?(?::[^{{}}]*+)?\}}"
_FORMAT_SPEC_PATTERN = rf"(?:[^{{}}]++|\{{\{{(?:[^{{}}]++|{_NESTED_FIELD_PATTERN})*+\}}\}}|{_NESTED_FIELD_PATTERN})*+"
_FIELD_OR_BRACE_PATTERN = rf"\{{\{{|\}}\}}|{_FIELD_START_PATTERN}(?:![rsa])?(?::{_FORMAT_SPEC_PATTERN})?\}}|[{{}}]"


def parse_format_usage(node: Column) -> Column:
    """Return a struct (is_invalid, wanted, given) if the node formats a string literal, else null.

    ``given`` is null when the arguments can't be determined statically.
    """
    method = first_child(node, "func")
    percent_template = F.when(
        first_child(node, "op")["kind"] == "Mod", first_child(node, "left")["text"]
    )
    brace_template = F.when(
        method["name"] == "format", first_child(method, "value")["text"]
    )
    return F.when(
        percent_template.isNotNull(),
        _parse_percent_format(percent_template, first_child(node, "right")),
    ).when(brace_template.isNotNull(), _parse_str_format(brace_template, node))


def format_rules(node: Column) -> dict[str, Rule]:
    """Build the rules for a node whose ``format`` field holds its ``parse_format_usage`` result."""
    usage = node["format"]
    has_missing_args, has_unused_args = (
        ~usage["is_invalid"]
        & (F.array_size(F.array_except(usage[left], usage[right])) > 0)
        for left, right in (("wanted", "given"), ("given", "wanted"))
    )
    has_fields = F.array_contains(children(node, "values")["kind"], "FormattedValue")
    return {
        "fstring_without_fields": Rule(
            (node["kind"] == "JoinedStr") & ~node["in_fstring"] & ~has_fields,
            "this f-string formats nothing",
        ),
        "format_invalid": Rule(
            usage["is_invalid"], "no arguments can make this format work"
        ),
        "format_missing_argument": Rule(
            has_missing_args, "the format has a field that no argument fills"
        ),
        "format_unused_argument": Rule(
            has_unused_args, "no field of the format uses some argument"
        ),
    }


def _positional_arg_keys(items: Column) -> Column:
    return F.transform(items, lambda _, index: index.cast("string"))


def _named_arg_keys(names: Column) -> Column:
    return F.transform(names, lambda name: F.concat(F.lit("="), name))


def _overflows(digits: Column, number_type: str) -> Column:
    return digits.rlike(r"\A\d+\z") & digits.try_cast(number_type).isNull()


def _parse_percent_format(template: Column, right: Column) -> Column:
    def parse_conversion(conversion: Column) -> Column:
        groups = enumerate(("key", "width", "precision", "letter"), 1)
        return record(
            **{
                name: F.regexp_extract(conversion, _CONVERSION_PATTERN, n)
                for n, name in groups
            }
        )

    def is_invalid_conversion(spec: Column) -> Column:
        has_overflow = _overflows(spec["width"], "bigint") | _overflows(
            spec["precision"], "int"
        )
        return ~spec["letter"].isin(_CONVERSION_TYPES) | has_overflow

    def build_usage(conversions: Column) -> Column:
        keys = F.array_remove(conversions["key"], "")
        sizes = F.concat(conversions["width"], conversions["precision"])
        positional = F.concat(
            F.filter(conversions["key"], lambda key: key == ""),
            F.filter(sizes, lambda size: size == "*"),
        )
        is_mixed = (F.array_size(keys) > 0) & (F.array_size(positional) > 0)
        is_single_dict_arg = (right["kind"] == "Dict") & (F.array_size(positional) == 1)
        names = F.transform(
            keys, lambda key: F.substr(key, F.lit(2), F.length(key) - 2)
        )
        return record(
            is_invalid=F.exists(conversions, is_invalid_conversion) | is_mixed,
            wanted=F.concat(_positional_arg_keys(positional), _named_arg_keys(names)),
            given=F.when(~is_single_dict_arg, _percent_arguments(right)),
        )

    matches = F.array_remove(
        F.regexp_extract_all(template, F.lit(_CONVERSION_PATTERN), 0), "%%"
    )
    return let(F.transform(matches, parse_conversion), build_usage)


def _percent_arguments(right: Column) -> Column:
    values = children(right, "elts")
    keys = children(right, "keys")["text"]
    return F.when(
        (right["kind"] == "Tuple") & (count_starred(values) == 0),
        _positional_arg_keys(values),
    ).when(
        (right["kind"] == "Dict") & F.forall(keys, F.isnotnull), _named_arg_keys(keys)
    )


def _parse_str_format(template: Column, call: Column) -> Column:
    arguments = children(call, "args")
    keywords = children(call, "keywords")["name"]
    has_no_unpacking = (count_starred(arguments) == 0) & F.forall(keywords, F.isnotnull)

    def extract_field_names(token: Column) -> Column:
        matches = F.regexp_extract_all(token, F.lit(r"\{\{|" + _FIELD_START_PATTERN), 0)
        field_starts = F.array_remove(matches, "{{")
        return F.transform(
            field_starts, lambda start: F.regexp_extract(start, _FIELD_START_PATTERN, 1)
        )

    def build_usage(tokens: Column, names: Column) -> Column:
        auto_numbered = F.filter(names, lambda name: name == "")
        indices = F.filter(names, lambda name: name.rlike(r"\A\d+\z"))
        has_unmatched_brace = (
            count_where(tokens, lambda token: token.isin("{", "}")) > 0
        )
        is_mixed = (F.array_size(auto_numbered) > 0) & (F.array_size(indices) > 0)
        has_overflow = F.exists(indices, lambda index: _overflows(index, "bigint"))
        return record(
            is_invalid=has_unmatched_brace | is_mixed | has_overflow,
            wanted=F.concat(
                _positional_arg_keys(auto_numbered),
                indices.try_cast("array<bigint>").cast("array<string>"),
                _named_arg_keys(F.filter(names, lambda name: name.rlike(r"\D"))),
            ),
            given=F.when(
                has_no_unpacking,
                F.concat(_positional_arg_keys(arguments), _named_arg_keys(keywords)),
            ),
        )

    return let(
        F.regexp_extract_all(template, F.lit(_FIELD_OR_BRACE_PATTERN), 0),
        lambda tokens: let(
            F.flatten(F.transform(tokens, extract_field_names)),
            partial(build_usage, tokens),
        ),
    )
