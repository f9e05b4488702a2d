"""Bitwise majority vote over a short array of hashes, using expressions that support Spark codegen.

Counting each of the 64 bits separately would take 64 interpreted passes over the array. Instead, a
carry-save adder updates all 64 counters at once: a *wire* is a long that holds one binary digit of
every counter, and three wires of one digit reduce to a sum wire for that digit and a carry wire for the next.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame

HASHES_PER_STEP = 16


def with_bit_majority(
    df: DataFrame, hashes_col: str, max_length: int, output_col: str
) -> DataFrame:
    """Replace an array of 1 to ``max_length`` longs with one long holding the bits set in more than half of them."""
    other_cols = [column for column in df.columns if column != hashes_col]
    wire_names = (f"_wire{n}" for n in count())
    # Bias the counters so that they reach a power of two only on a strict majority.
    top_digit = (max_length // 2).bit_length() + 1
    bias = f"bigint({2**top_digit - 1} - shiftright(size({hashes_col}), 1))"
    digits = [
        [f"coalesce(-(shiftright({bias}, {digit}) & 1), 0L)"]
        for digit in range(top_digit)
    ] + [[]]
    pending_indices = list(range(max_length))

    while pending_indices or any(len(wires) > 2 for wires in digits[:top_digit]):
        digits = _carry_save_add(digits)
        has_new_inputs = bool(pending_indices)
        digits[0] += [
            f"coalesce(get({hashes_col}, {i}), 0L)"
            for i in pending_indices[:HASHES_PER_STEP]
        ]
        pending_indices = pending_indices[HASHES_PER_STEP:]
        aliased = [[(wire, next(wire_names)) for wire in wires] for wires in digits]
        df = df.selectExpr(
            *other_cols,
            hashes_col,
            *(f"{wire} AS {alias}" for wires in aliased for wire, alias in wires),
        )
        digits = [[alias for _, alias in wires] for wires in aliased]
        if has_new_inputs:
            # A generator (explode) starts a new Java method, which keeps each method small enough to be compiled.
            first_wire = digits[0][0]
            df = df.selectExpr(
                *(c for c in df.columns if c != first_wire),
                f"explode(array({first_wire})) AS {first_wire}",
            )

    carry = "0L"
    for wires in digits[:top_digit]:
        a, b = [*wires, "0L", "0L"][:2]
        carry = f"(({a} & {b}) | ({carry} & ({a} | {b})))"
    return df.selectExpr(
        *other_cols,
        f"{reduce('{} | {}'.format, digits[top_digit], carry)} AS {output_col}",
    )


def _carry_save_add(digits: list[list[str]]) -> list[list[str]]:
    """Reduce the number of wires while preserving the counts. Top-digit wires never overlap and are left unchanged."""
    reduced = [[] for _ in digits[1:]] + [list(digits[-1])]
    for digit, wires in enumerate(digits[:-1]):
        for a, b, c in zip(wires[0::3], wires[1::3], wires[2::3]):
            reduced[digit].append(f"{a} ^ {b} ^ {c}")
            reduced[digit + 1].append(f"({a} & {b}) | ({c} & ({a} | {b}))")
        reduced[digit] += wires[len(wires) // 3 * 3 :]
    return reduced
