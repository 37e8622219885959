"""Text file formats. Each reads with a declared schema and writes files that it can read back."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameReader, functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

# Multiline files are not splittable, so cap their size.
MAX_RECORDS_PER_FILE = 500_000
# Spark zero-pads part file numbers to five digits, so more files than this would not sort lexicographically.
FILES_PER_RANGE = 100_000
LINE_BREAKS = "\r\n"
# A Unicode noncharacter (reserved for internal use), used as a placeholder for options that Spark cannot disable.
_SENTINEL_CHAR = chr(0xFDD0)
# Without charToEscapeQuoteEscaping, the parser drops a NUL character next to a quote.
_QUOTE_ESCAPE_OPTIONS = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}

Reader = DataFrameReader | DataStreamReader


def _normalise_name(name: str) -> str:
    return "".join(filter(str.isalnum, name.lower()))


def _replace_chars(text: Column, chars: str, replacement: str) -> Column:
    return F.translate(text, chars, replacement * len(chars))


@dataclass(frozen=True)
class Delimited:
    """UTF-8 text delimited by `separator`. Nulls are stored as empty fields, and whitespace is always preserved.

    Attributes:
        header: Whether each file has a header row. If so, columns are matched by name, ignoring case and
            punctuation, and extra columns are ignored. Only streaming reads require exactly the declared columns.
        header_names: Mapping from column name to header name, for columns where the two differ.
        optional: Columns that may be missing from the header, in which case they are read as null.
        quoted: Whether fields with special characters are double-quoted, with embedded quotes escaped by doubling.
        multiline: Whether quoted fields may contain line breaks. If so, each file is read by a single task.
        substitute: Replacement written for each character that the format cannot represent.
        line_end: The exact line separator. Auto-detected by default.
    """

    separator: str = ","
    header: bool = True
    header_names: Mapping[str, str] = field(default_factory=dict)
    optional: Sequence[str] = ()
    quoted: bool = True
    multiline: bool = False
    substitute: str = "?"
    line_end: str | None = None

    def read(
        self, reader: Reader, path: str, schema: StructType, *extra_cols: Column
    ) -> DataFrame:
        """Read the records at `path` and append `extra_cols`. Values that do not parse as their type become null."""
        options = {
            "multiLine": self.multiline,
            "enforceSchema": False,
            **self._shared_options(),
        }
        if self.quoted:
            # Without a custom nullValue, Spark also reads a quoted empty string (`""`) as null.
            options["nullValue"] = _SENTINEL_CHAR
        reader = reader.options(**options)
        header_cols = (
            reader.csv(path).columns
            if self.header and isinstance(reader, DataFrameReader)
            else []
        )
        file_cols = header_cols or [self._in_header(name) for name in schema.names]

        by_normalised_name = {_normalise_name(name): name for name in file_cols}
        column_types = dict.fromkeys(file_cols, StringType())
        select_cols = []
        for column in schema:
            if name := by_normalised_name.get(
                _normalise_name(self._in_header(column.name))
            ):
                column_types[name] = column.dataType
                select_cols.append(F.col(f"`{name}`").alias(column.name))
            elif column.name in self.optional:
                select_cols.append(F.lit(None).cast(column.dataType).alias(column.name))
            else:
                raise ValueError(
                    f"The header of {path} lacks {self._in_header(column.name)}"
                )
        read_schema = StructType(
            [StructField(name, data_type) for name, data_type in column_types.items()]
        )
        return reader.schema(read_schema).csv(path).select(*select_cols, *extra_cols)

    def write(self, df: DataFrame, path: str, sorted_by: str | None = None) -> None:
        """Write `df` to a new directory.

        If `df` is `sorted_by` a column, files go into numbered subdirectories so that path order matches row order.
        """
        unsupported_chars = "" if self.multiline else LINE_BREAKS
        if not self.quoted:
            unsupported_chars += self.separator + _SENTINEL_CHAR
        output_cols = []
        for column in df.schema:
            value = F.col(column.name)
            if unsupported_chars and isinstance(column.dataType, StringType):
                value = _replace_chars(value, unsupported_chars, self.substitute)
            output_cols.append(value.alias(self._in_header(column.name)))
        writer = df.select(*output_cols).write
        if sorted_by:
            range_col = F.format_string(
                "%05d", F.floor(F.spark_partition_id() / FILES_PER_RANGE)
            ).alias("range")
            sorted_df = df.select(*output_cols, range_col).sortWithinPartitions(
                "range", self._in_header(sorted_by)
            )
            writer = sorted_df.write.partitionBy("range")
        writer.options(
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            emptyValue='""' if self.quoted else "",
            timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
            maxRecordsPerFile=MAX_RECORDS_PER_FILE if self.multiline else 0,
            **self._shared_options(),
        ).csv(path)

    def _in_header(self, name: str) -> str:
        return self.header_names.get(name, name)

    def _shared_options(self) -> dict[str, str | bool]:
        options = {"sep": self.separator, "header": self.header, "encoding": "UTF-8"}
        options |= _QUOTE_ESCAPE_OPTIONS if self.quoted else {"quote": _SENTINEL_CHAR}
        if self.line_end:
            options["lineSep"] = self.line_end
        return options


@dataclass(frozen=True)
class LineFormat:
    """Plain text with one unparsed record per line.

    Attributes:
        after_number: If set, each line is prefixed with its line number and this separator. A line containing only
            the number is read as null text.
    """

    after_number: str = ""

    def read(
        self, reader: Reader, path: str, schema: StructType, *extra_cols: Column
    ) -> DataFrame:
        """Read the lines at `path` and append `extra_cols`."""
        lines_df = reader.text(path)
        if not self.after_number:
            return lines_df.select(F.col("value").alias(*schema.names), *extra_cols)
        number_col_name, text_col_name = schema.names
        line_number = F.substring_index("value", self.after_number, 1)
        text = F.substr(
            F.col("value"), F.length(line_number) + len(self.after_number) + 1
        )
        return lines_df.select(
            line_number.try_cast("bigint").alias(number_col_name),
            F.when(F.col("value").contains(self.after_number), text).alias(
                text_col_name
            ),
            *extra_cols,
        )

    def write(self, df: DataFrame, path: str) -> None:
        """Write `df` to a new directory, replacing embedded line breaks with `?`."""
        df.select(
            _replace_chars(
                F.concat_ws(self.after_number, *df.columns), LINE_BREAKS, "?"
            )
        ).write.text(path)


FileFormat = Delimited | LineFormat
