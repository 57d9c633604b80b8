"""Decoding and encoding of message payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c) -> Column:
    """Bytes read as UTF-8 text; invalid sequences become U+FFFD, NULL stays NULL."""
    return F.make_valid_utf8(_col(c).cast("string"))


def payload_text(c) -> Column:
    """Bytes read as text for the JSON parser, with no validation pass.

    The parser itself replaces what it cannot read, so the cheaper plain cast
    gives the same parsed values as :func:`decode_utf8`.
    """
    return _col(c).cast("string")


#: Spark's parser takes single-quoted names and bare NaN by default, which are no JSON.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


#: Marks the end of a document; see :func:`read_document`.
_END = "__end"


# The expressions below are SQL text: a schema has many fields, and text costs far less to hand to Spark than columns.


def json_member(document: str, name: str) -> str:
    """A member of a JSON object held as a Variant; NULL where there is none."""
    return f"try_variant_get({document}, '$.{name}', 'variant')"


def json_elements(document: str) -> str:
    """The elements of a JSON array held as a Variant; NULL for anything else."""
    return f"try_variant_get({document}, '$', 'array<variant>')"


def _may_hold_structure(value: str, dtype, depth: int = 0) -> str:
    """Whether some text starts like a JSON object or array, which the parser may have turned into text."""
    if isinstance(dtype, StringType):
        return f"coalesce(left({value}, 1) in ('{{', '['), false)"
    if isinstance(dtype, StructType):
        return "(" + " or ".join(["false", *(_may_hold_structure(f"{value}.`{f.name}`", f.dataType, depth) for f in dtype.fields)]) + ")"
    if isinstance(dtype, ArrayType):
        return f"coalesce(exists({value}, x{depth} -> {_may_hold_structure(f'x{depth}', dtype.elementType, depth + 1)}), false)"
    return "false"


def _without_structures(value: str, document: str, dtype, depth: int = 0) -> str:
    """``value`` with NULL for each text that is an object or array in the ``document`` it was parsed from."""
    if isinstance(dtype, StringType):
        return f"if(schema_of_variant({document}) rlike '^(OBJECT|ARRAY)', null, {value})"
    if isinstance(dtype, StructType):
        fields = [f"'{f.name}', " + _without_structures(f"{value}.`{f.name}`", json_member(document, f.name), f.dataType, depth) for f in dtype.fields]
        return f"if({value} is null, null, named_struct({', '.join(fields)}))"
    if isinstance(dtype, ArrayType):
        inner = _without_structures(f"x{depth}", f"d{depth}", dtype.elementType, depth + 1)
        return f"if({value} is null, null, zip_with({value}, {json_elements(document)}, (x{depth}, d{depth}) -> {inner}))"
    return value


def _computed_once(value: Column, name: str, body: str) -> Column:
    """``body``, which refers to ``value`` as ``name``, with ``value`` computed once a row."""
    return F.call_function("transform", F.array(value), F.expr(f"{name} -> {body}"))[0]


def read_document(text, schema: StructType) -> Column:
    """Parse text that should be exactly one JSON object, as a struct (is_object, fields).

    ``fields`` follows ``schema`` by the rules of :func:`parse_json`. The text is parsed as the first element of an
    array that ends with a mark of its own, so anything but one whole object, such as more text after it, spoils the
    array; no second pass over the text is needed to notice. A second pass is made only for the rare record with a
    text field that starts like an object or array, to tell such text from a structure.
    """
    t = _col(text)
    element = StructType([*schema.fields, StructField(_END, IntegerType())])
    closed = F.concat(F.lit("["), t, F.lit(f',{{"{_END}":1}}]'))
    found = F.struct(t.alias("text"), F.from_json(closed, ArrayType(element), STRICT).alias("rows"))
    row = "found.rows[0]"
    fields = "named_struct(" + ", ".join(f"'{f.name}', {row}.`{f.name}`" for f in schema.fields) + ")"
    exact = f"transform(array(try_parse_json(found.text)), document -> {_without_structures(row, 'document', schema)})[0]"
    nothing = "named_struct(" + ", ".join(f"'{f.name}', cast(null as {f.dataType.simpleString()})" for f in schema.fields) + ")"
    is_object = f"coalesce(size(found.rows) = 2 and found.rows[1].`{_END}` = 1 and {row} is not null, false)"
    cases = f"case when not {is_object} then {nothing} when {_may_hold_structure(row, schema)} then {exact} else {fields} end"
    return _computed_once(found, "found", f"named_struct('is_object', {is_object}, 'fields', {cases})")


def parse_json(text, schema: StructType) -> Column:
    """Parse JSON text against ``schema``, permissively.

    Undeclared fields are ignored and absent or null ones are NULL. A field of
    the wrong JSON type is NULL while its siblings keep their values; that
    goes for an object or array in a string field too, but a number there
    becomes its text. Text that is not exactly one JSON object gives a struct
    of NULLs; NULL or empty text gives NULL.
    """
    t = _col(text)
    return F.when(F.length(t) > 0, read_document(t, schema)["fields"])


def encode_json(struct) -> Column:
    """Serialise a struct as one JSON object in field order, leaving out NULL fields."""
    return F.to_json(_col(struct))


def evaluate_once(df, exprs: dict, keep=()):
    """``keep`` columns plus each of ``exprs`` (``{name: column}``), computed once per row.

    The optimizer copies an aliased expression into every filter that later
    reads it and pushes such filters down, next to the scan; for a JSON parse
    that means parsing again (once per field read) before any repartition has
    spread the work. Expressions computed inside a one-element generator
    cannot be copied below it, so each is evaluated exactly once, where it
    stands in the plan.
    """
    packed = F.array(F.struct(*[c.alias(n) for n, c in exprs.items()]))
    out = df.select(*keep, F.posexplode_outer(packed).alias("__pos", "__once"))
    return out.select(*keep, *[F.col("__once").getField(n).alias(n) for n in exprs])


def with_parsed_json(df, text, schema: StructType, name: str, keep=()):
    """``keep`` columns plus ``name``, the text parsed as by :func:`parse_json`, once per row (see :func:`evaluate_once`)."""
    return evaluate_once(df, {name: parse_json(text, schema)}, keep)


def build_struct(*named) -> Column:
    """Pack ``(name, column)`` pairs, or plain column names, into one struct."""
    parts = []
    for item in named:
        if isinstance(item, tuple):
            name, value = item
            parts.append(_col(value).alias(name))
        else:
            parts.append(_col(item))
    return F.struct(*parts)
