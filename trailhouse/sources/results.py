"""Report exports to the results directory, for use by downstream reporting tools."""

from pyspark.sql import DataFrame

# Options shared by each format's reader and writer. Parquet and JSON round-trip losslessly; CSV
# reads empty strings back as null.
FORMAT_OPTIONS = {
    "parquet": {},
    "json": {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    },
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    },
}


def export_report(
    report: DataFrame, results_dir: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Write a report, including column names, to ``report=<name>`` and read it back.

    Overwrites any previous export of the same report. The rest of the directory is left untouched.
    """
    if not name.isidentifier():
        raise ValueError(f"not a report name: {name!r}")
    report_path = f"{results_dir}/report={name}"
    options = FORMAT_OPTIONS[file_format]
    report.write.save(report_path, file_format, mode="overwrite", **options)
    return report.sparkSession.read.load(
        report_path, file_format, report.schema, **options
    )
