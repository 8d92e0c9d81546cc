"""Naive reference implementations of segmentation, word extraction and Thai date parsing."""

import datetime as dt

import regex

# Thai month names, full then abbreviated, starting with January.
MONTHS = """
    มกราคม กุมภาพันธ์ มีนาคม เมษายน พฤษภาคม มิถุนายน
    กรกฎาคม สิงหาคม กันยายน ตุลาคม พฤศจิกายน ธันวาคม
    ม.ค. ก.พ. มี.ค. เม.ย. พ.ค. มิ.ย. ก.ค. ส.ค. ก.ย. ต.ค. พ.ย. ธ.ค.
""".split()

GAP_TOKEN = regex.compile(r"[\p{L}\p{M}]+|\p{Nd}+(?:\.\p{Nd}+)*|.", regex.DOTALL)


def strip(text):
    return regex.sub(r"^\p{White_Space}+|\p{White_Space}+\Z", "", text)


def parse_thai_date(text):
    try:
        day, month, year = text.split()[:3]
        month_no = MONTHS.index(month) % 12 + 1
        return dt.date(int(year) - 543, month_no, int(day))
    except ValueError:
        return None


def segment(text, terms):
    def is_boundary(pos):
        pair = text[max(pos - 1, 0) : pos + 1]
        return not (len(pair) == 2 and pair.isascii() and pair.isalnum())

    tokens, gap, pos = [], "", 0
    while pos < len(text):
        matches = [
            t for t in terms if text.startswith(t, pos) and is_boundary(pos + len(t))
        ]
        if matches and is_boundary(pos):
            tokens += [*GAP_TOKEN.findall(gap), max(matches, key=len)]
            gap, pos = "", pos + len(tokens[-1])
        else:
            gap, pos = gap + text[pos], pos + 1
    return tokens + GAP_TOKEN.findall(gap)


def words(tokens):
    return [token.lower() for token in tokens if regex.search(r"[\p{L}\p{Nd}]", token)]


def entity_bounds(labels):
    mask = "".join(
        "." if label is None or strip(label) == "O" else "x" for label in labels
    )
    return {(match.start(), match.end() - 1) for match in regex.finditer("x+", mask)}


def f1(gold: set, predicted: set) -> float:
    return 2 * len(gold & predicted) / (len(gold) + len(predicted))


def is_tree(heads: dict) -> bool:
    """Return whether every position is reachable from a single root whose head is None."""
    visited = [pos for pos, head in heads.items() if head is None][:1]
    for parent in visited:
        visited += [pos for pos, head in heads.items() if head == parent]
    return len(visited) == len(heads)
