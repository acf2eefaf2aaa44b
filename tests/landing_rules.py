"""A plain-Python statement of the landing CSV rules, used to check the Spark parse."""

from __future__ import annotations

import datetime as dt
import re

import pyarrow.parquet as pq

from vitalflow.schemas import OBSERVATION_COLUMNS, OBSERVATION_TEXT_COLUMNS

NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def split(line: str) -> list[str]:
    cells, cur, quoted, i = [], [], False, 0
    while i < len(line):
        ch = line[i]
        if quoted:
            if ch == '"' and i + 1 < len(line) and line[i + 1] == '"':
                cur.append('"')
                i += 1
            elif ch == '"':
                quoted = False
            else:
                cur.append(ch)
        elif ch == '"':
            quoted = True
        elif ch == ",":
            cells.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    cells.append("".join(cur))
    return cells


def typed(name: str, cell: str | None):
    if cell is None or cell == "":
        return None
    if name in OBSERVATION_TEXT_COLUMNS:
        return cell
    if name == "date":
        if not DATE.match(cell):
            return None
        try:
            return dt.date.fromisoformat(cell)
        except ValueError:
            return None
    t = cell.strip(" ")
    if t == "NaN" or NUMBER.match(t):
        return float(t)
    return None


def data_lines(tables_dir: str):
    t = pq.read_table(f"{tables_dir}/landing_lines.parquet").to_pylist()
    for r in t:
        text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        if r["line_no"] > 1 and text != "":
            yield r, text


def parse_by_position(tables_dir: str) -> list[tuple]:
    out = []
    for r, text in data_lines(tables_dir):
        cells = split(text)
        cells += [None] * (len(OBSERVATION_COLUMNS) - len(cells))
        out.append((r["file_name"], r["line_no"],
                    *[typed(c, v) for c, v in zip(OBSERVATION_COLUMNS, cells)]))
    return out


def bad_lines(tables_dir: str) -> list[tuple]:
    out = []
    for r, text in data_lines(tables_dir):
        cells = split(text)
        if len(cells) != len(OBSERVATION_COLUMNS):
            out.append((r["file_name"], r["line_no"], r["line"], "cell_count"))
        elif any(v != "" and typed(c, v) is None for c, v in zip(OBSERVATION_COLUMNS, cells)):
            out.append((r["file_name"], r["line_no"], r["line"], "bad_value"))
    return out
