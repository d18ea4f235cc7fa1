"""Brute-force reference implementations of the corpus operators."""

import re

import xxhash


def sorted_distinct_documents(rows) -> list[tuple[int | None, str]]:
    """Return the distinct documents, ordered by id (nulls last) and then by text hash."""

    def sort_key(document):
        text_hash = xxhash.xxh64_digest(document[1].encode(), 42)
        return document[0] is None, document[0], int.from_bytes(text_hash, signed=True)

    return sorted({(doc_id, text or "") for doc_id, text in rows}, key=sort_key)


def remove_duplicate_substrings(
    rows, window_size: int
) -> dict[tuple, tuple[bytes, list[tuple[int, int]]]]:
    seen, results = set(), {}
    for doc_id, text in sorted_distinct_documents(rows):
        data = text.encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                removal_mask[start : start + window_size] = b"x" * window_size
            seen.add(data[start : start + window_size])
        deduplicated = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id, text] = deduplicated, [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ]
    return results


def edit_distance(source: str, target: str) -> int:
    previous_row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        current_row = [i]
        for j, b in enumerate(target):
            current_row.append(
                min(
                    previous_row[j] + (a != b),
                    previous_row[j + 1] + 1,
                    current_row[j] + 1,
                )
            )
        previous_row = current_row
    return previous_row[-1]


def find_duplicate_lines(
    rows, max_edits: int, min_near_length: int
) -> dict[tuple, list[int]]:
    def is_near_duplicate(a: str, b: str) -> bool:
        comparable = (
            min(len(a), len(b)) >= min_near_length and abs(len(a) - len(b)) <= max_edits
        )
        return comparable and edit_distance(a, b) <= max_edits

    seen, results = set(), {}
    for doc_id, text in sorted_distinct_documents(rows):
        results[doc_id, text] = []
        for line_number, line in enumerate(text.split("\n")):
            if line.strip():
                if line in seen or any(
                    is_near_duplicate(line, seen_line) for seen_line in seen
                ):
                    results[doc_id, text].append(line_number)
                seen.add(line)
    return results


def simhash(text: str | None, shingle_size: int = 4) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        words[i : i + shingle_size]
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node], node = parent[parent[node]], parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    assignment = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
