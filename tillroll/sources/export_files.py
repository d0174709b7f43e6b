"""Raw CSV export files (one table row per file, the whole file as text) to typed lines.

Splitting a file into records has to honour quoting: a quoted field may hold
commas, ``""`` for a quote, and line breaks, and records end at LF or CRLF
outside quotes. Python's ``csv`` module does exactly that, so each task parses
its files with it inside ``mapInPandas`` (files are spread over tasks by
Spark; one file is one unit of work). Everything after the split - missing
tokens, number and date typing, cleaning - is ordinary Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import null_if_missing_token, parse_invoice_date
from tillroll.operators import cleaning

EXPORT_HEADER = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price",
                 "Customer ID", "Country"]
LINE_FIELDS = ["invoice", "stock_code", "description", "quantity", "invoice_date", "price",
               "customer_id", "country"]

_RECORD_SCHEMA = ("export_id bigint, record_no bigint, invoice string, stock_code string, "
                  "description string, quantity string, invoice_date string, price string, "
                  "customer_id string, country string")


def split_records(exports: DataFrame) -> DataFrame:
    """One row per data record of each file, all fields as text, numbered from 1.

    The header record is skipped, blank records are skipped, and a final line
    break starts no record. A record with fewer fields than the header gets
    nulls for the missing ones; extra fields are ignored. Only LF and CRLF end a
    record: a carriage return by itself is text.
    """
    width = len(LINE_FIELDS)

    def parse(batches):
        import csv
        import io
        import re

        import pandas

        csv.field_size_limit(2**31 - 1)  # notes may be long
        for pdf in batches:
            out = {name: [] for name in ["export_id", "record_no"] + LINE_FIELDS}
            for export_id, body in zip(pdf["export_id"], pdf["body"]):
                if body is None:
                    continue
                lone = None
                if re.search("\r(?!\n)", body):
                    # The reader would end a record there, so a character that the file lacks stands in for it.
                    lone = next(c for c in map(chr, range(0xE000, 0x110000)) if c not in body)
                    body = re.sub("\r(?!\n)", lone, body)
                reader = csv.reader(io.StringIO(body, newline=""), delimiter=",",
                                    quotechar='"', doublequote=True, strict=False)
                record_no = 0
                header_seen = False
                for fields in reader:
                    if not fields:
                        continue
                    if not header_seen:
                        header_seen = True
                        continue
                    record_no += 1
                    fields = (fields + [None] * width)[:width]
                    out["export_id"].append(int(export_id))
                    out["record_no"].append(record_no)
                    for name, value in zip(LINE_FIELDS, fields):
                        out[name].append(value.replace(lone, "\r") if lone and value else value)
            yield pandas.DataFrame(out)

    return exports.select("export_id", "body").mapInPandas(parse, _RECORD_SCHEMA)


def type_records(records: DataFrame) -> DataFrame:
    """Missing tokens to null, quantity to long, price to double, sale time parsed.

    Other fields, the buyer number included, stay text exactly as written.
    """
    cleaned = {name: null_if_missing_token(F.col(name)) for name in LINE_FIELDS}
    return records.select(
        "export_id", "record_no",
        cleaned["invoice"].alias("invoice"),
        cleaned["stock_code"].alias("stock_code"),
        cleaned["description"].alias("description"),
        cleaned["quantity"].try_cast("bigint").alias("quantity"),
        parse_invoice_date(cleaned["invoice_date"]).alias("invoice_date"),
        cleaned["price"].try_cast("double").alias("price"),
        cleaned["customer_id"].alias("customer_id"),
        cleaned["country"].alias("country"))


def parse_exports(exports: DataFrame) -> DataFrame:
    """Typed invoice lines of every export file, one row per CSV record."""
    return type_records(split_records(exports))


def clean_export_lines(parsed: DataFrame) -> DataFrame:
    """The cleaning rules applied to parsed export lines (record number ignored).

    Repeated lines are compared on the file and the eight parsed fields.
    """
    return cleaning.clean_transactions(parsed.drop("record_no"))


def read_transactions_csv(spark, path: str, multi_line: bool = True) -> DataFrame:
    """Raw invoice lines from CSV files with the export header, typed like ``parse_exports``.

    Quoted fields may hold commas, doubled quotes and line breaks; ``multi_line``
    must stay on for such files, which makes each file one unit of work. Fields
    are read as text, then missing tokens, numbers and sale times are typed in
    Spark expressions. The buyer number stays text for the cleaning rules.
    """
    schema = ", ".join(f"`{h}` string" for h in EXPORT_HEADER)
    raw = (spark.read.option("header", True).option("escape", '"').option("quote", '"')
           .option("multiLine", multi_line).option("encoding", "UTF-8")
           .option("mode", "PERMISSIVE").schema(schema).csv(path))
    renamed = raw.select(*[F.col(f"`{h}`").alias(n) for h, n in zip(EXPORT_HEADER, LINE_FIELDS)])
    cleaned = {name: null_if_missing_token(F.col(name)) for name in LINE_FIELDS}
    return renamed.select(
        cleaned["invoice"].alias("invoice"),
        cleaned["stock_code"].alias("stock_code"),
        cleaned["description"].alias("description"),
        cleaned["quantity"].try_cast("bigint").alias("quantity"),
        parse_invoice_date(cleaned["invoice_date"]).alias("invoice_date"),
        cleaned["price"].try_cast("double").alias("price"),
        cleaned["customer_id"].alias("customer_id"),
        cleaned["country"].alias("country"))
