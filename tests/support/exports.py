"""Read and write CSV without Spark to simulate upstream producers and downstream consumers."""

import csv
from collections.abc import Iterable, Sequence
from pathlib import Path


def read_csv_folder(folder: Path) -> tuple[list[str], list[tuple[str, ...]]]:
    """Return the shared header and the records of a folder's CSV files, in file order."""
    headers, records = set(), []
    for path in sorted(folder.glob("*.csv")):
        with path.open(encoding="utf-8-sig", newline="") as csv_file:
            header, *data_rows = map(tuple, csv.reader(csv_file))
        headers.add(header)
        records += data_rows
    (header,) = headers
    return list(header), records


def write_csv_file(
    path: Path, header: Sequence[str], records: Iterable[Iterable[object]]
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="utf-8-sig", newline="") as csv_file:
        csv.writer(csv_file).writerows([header, *records])


def as_text(records: Iterable[tuple]) -> list[tuple[str, ...]]:
    """Convert values to CSV-style strings, with nulls as empty strings, and sort the rows."""
    return sorted(
        tuple("" if value is None else str(value) for value in row) for row in records
    )
