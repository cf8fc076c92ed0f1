"""Text fingerprinting with invertible Bloom lookup tables (IBLTs) of paragraph digests.

Each distinct paragraph is hashed to a digest, which is inserted into three cells of a table. Subtracting the tables
of two versions cancels all shared digests, regardless of how many there are. The difference is decoded by peeling:
a pure cell contains a single digest, and removing that digest can make other cells pure (Eppstein et al., "What's
the Difference? Efficient Set Reconciliation without Prior Context", 2011). If peeling stalls, the tables are
rebuilt with more cells.

A paragraph is a non-empty line. Paragraph order and duplicates are ignored. Everything is computed per row with
native Spark expressions, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm.corpus import whole_text
from paysieve.llm.expressions import ProjectionChain, let, find_indices

DEFAULT_CELLS = 24

# Number of equal-sized subtables. Each digest maps to one cell per subtable.
_N_SUBTABLES = 3
_GROWTH_FACTOR = 3
_POSITION_BITS = 32
_EMPTY_CELL = "named_struct('count', 0L, 'digests', 0L, 'checks', 0L)"
# Iteration budget for peeling and retries. A comparison needs only a small fraction of it.
_EXTRA_PEEL_STEPS = 48
_STEPS_PER_DIGEST = 2


def paragraph_digests(text: Column) -> Column:
    """Return the distinct paragraph digests of ``text``. They are positive, so the sign can encode the version."""
    paragraphs = F.array_remove(
        F.split(F.replace(text, F.lit("\r"), F.lit("\n")), "\n"), ""
    )
    return F.array_distinct(
        F.transform(
            paragraphs, lambda line: F.shiftrightunsigned(F.xxhash64(line), 2) + 1
        )
    )


def fingerprint_documents(
    documents: DataFrame,
    n_cells: int = DEFAULT_CELLS,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ID and ``fingerprint``, a serialized IBLT of ``n_cells`` cells regardless of text length.

    Null text is treated as empty. IDs may be null or duplicated, and other columns are ignored.
    """
    chain = ProjectionChain(documents)
    _, tables = _build_sketches(chain, [text_column], n_cells)
    return chain.rows.select(
        id_column, _serialize_table(tables[0]).alias("fingerprint")
    )


def compare_fingerprints(
    pairs: DataFrame, old_column: str, new_column: str
) -> DataFrame:
    """Add a ``difference`` struct for two stored fingerprints: ``removed`` and ``added`` digests, and ``likeness``.

    Decoding cannot be retried without the source texts, so the result is null if the difference is too large to
    decode. It is also null if either fingerprint is null or their sizes differ.
    """
    chain = ProjectionChain(pairs)
    old = chain.compute(_deserialize_table(F.col(old_column)))
    new = chain.compute(_deserialize_table(F.col(new_column)))
    is_comparable = F.size(old) == F.size(new)
    initial_state = chain.compute(
        let(F.when(is_comparable, _subtract_tables(old, new)), _init_peel_state)
    )
    final_state = chain.compute(_peel(initial_state, None))
    return chain.finish(
        difference=F.when(
            is_comparable & _is_fully_decoded(final_state), _report(final_state, old)
        )
    )


def compare_versions(
    versions: DataFrame,
    text_column: str,
    *other_columns: str,
    n_cells: int = DEFAULT_CELLS,
) -> DataFrame:
    """Compare the base text in ``text_column`` with each version in ``other_columns``.

    Adds the base text's ``fingerprint`` and a ``<name>_difference`` struct per version. The struct contains that
    version's ``fingerprint``, the digests ``removed`` from and ``added`` to the base text, the ``n_cells`` used to
    decode them, and ``likeness``, the Jaccard similarity of the two paragraph sets.

    Null text is treated as empty, and two texts without paragraphs have a similarity of 1. Texts are never
    truncated. All rows and columns are preserved, except that output columns overwrite any with the same name.
    """
    chain = ProjectionChain(versions)
    digests, tables = _build_sketches(chain, [text_column, *other_columns], n_cells)

    def combine_with_base(
        values: Column, combine: Callable[[Column, Column], Column]
    ) -> Column:
        return chain.compute(
            F.transform(
                F.slice(values, 2, len(other_columns)), lambda x: combine(values[0], x)
            )
        )

    def build_report(state: Column, index: Column) -> Column:
        fields = _report(state, tables[0]).withField("n_cells", F.size(state["table"]))
        decode_error = F.raise_error(
            "the difference of two versions could not be recovered"
        )
        return F.when(
            _is_fully_decoded(state),
            fields.withField("fingerprint", _serialize_table(tables[index + 1])),
        ).otherwise(decode_error)

    signed = combine_with_base(
        digests, lambda base, other: F.concat(base, _negate_digests(other))
    )
    initial_states = combine_with_base(
        tables, lambda base, other: let(_subtract_tables(base, other), _init_peel_state)
    )
    reports = chain.compute(
        F.transform(
            chain.compute(F.zip_with(initial_states, signed, _peel)), build_report
        )
    )
    differences = {
        f"{column}_difference": reports[i] for i, column in enumerate(other_columns)
    }
    return chain.finish(fingerprint=_serialize_table(tables[0]), **differences)


def _build_sketches(
    chain: ProjectionChain, text_columns: Sequence[str], n_cells: int
) -> tuple[Column, Column]:
    """Return the paragraph digests and the IBLT for each text column."""
    if n_cells < _N_SUBTABLES or n_cells % _N_SUBTABLES:
        raise ValueError(f"n_cells must be a positive multiple of {_N_SUBTABLES}")
    digests = chain.compute(
        F.transform(F.array(*map(whole_text, text_columns)), paragraph_digests)
    )
    return digests, chain.compute(
        F.transform(
            digests, lambda x: _apply_signed_digests(_empty_table(F.lit(n_cells)), x)
        )
    )


def _empty_table(n_cells: Column) -> Column:
    return F.array_repeat(F.expr(_EMPTY_CELL), n_cells)


def _negate_digests(digests: Column) -> Column:
    return F.transform(digests, lambda digest: -digest)


def _update_cell(
    cell: Column, count: Column, digests: Column, checksums: Column
) -> Column:
    return F.struct(
        (cell["count"] + count).alias("count"),
        cell["digests"].bitwiseXOR(digests).alias("digests"),
        cell["checks"].bitwiseXOR(checksums).alias("checks"),
    )


def _apply_signed_digests(table: Column, signed: Column) -> Column:
    """Add the positive digests to ``table``, and subtract the negative ones.

    Each cell update is packed into one integer, with the cell index in the high bits and the digest's position in
    ``signed`` in the low bits. Sorting the updates with one marker per cell groups them by cell, which avoids an
    O(cells * digests) scan.
    """
    subtable_size = F.call_function("div", F.size(table), F.lit(_N_SUBTABLES))
    cell_stride = F.lit(1 << _POSITION_BITS)
    position_mask = (1 << _POSITION_BITS) - 1

    def build_updates(subtable: int) -> Column:
        def encode_update(digest: Column, position: Column) -> Column:
            cell = (
                F.pmod(
                    F.xxhash64(F.size(table) + subtable, F.abs(digest)), subtable_size
                )
                + subtable_size * subtable
            )
            return F.shiftleft(cell, _POSITION_BITS) + (position + 1)

        return F.transform(signed, encode_update)

    def apply_update(cell: Column, update: Column) -> Column:
        digest = F.element_at(signed, update.bitwiseAND(position_mask).cast("int"))
        return _update_cell(
            cell,
            F.when(digest > 0, 1).otherwise(-1),
            F.abs(digest),
            F.xxhash64(F.abs(digest)),
        )

    def update_table(updates: Column, offsets: Column) -> Column:
        def apply_cell_updates(cell: Column, index: Column) -> Column:
            n_updates = offsets[index + 1] - offsets[index] - 1
            updated = F.aggregate(
                F.slice(updates, offsets[index] + 2, n_updates), cell, apply_update
            )
            return F.when(n_updates == 0, cell).otherwise(updated)

        return F.transform(table, apply_cell_updates)

    def apply_sorted_updates(updates: Column) -> Column:
        marker_offsets = find_indices(
            updates, lambda update: update.bitwiseAND(position_mask) == 0
        )
        return let(marker_offsets, lambda offsets: update_table(updates, offsets))

    markers = F.sequence(
        F.lit(0).cast("long"), cell_stride * F.size(table), cell_stride
    )
    return let(
        F.sort_array(F.concat(markers, *map(build_updates, range(_N_SUBTABLES)))),
        apply_sorted_updates,
    )


def _subtract_tables(table: Column, other: Column) -> Column:
    return F.zip_with(
        table,
        other,
        lambda left, right: _update_cell(
            left, -right["count"], right["digests"], right["checks"]
        ),
    )


def _build_peel_state(table: Column, decoded: Column) -> Column:
    """Build the decoder state: residual ``table``, decoded digests (``found``) and pure-cell digests (``loose``)."""
    pure = F.filter(
        table,
        lambda cell: (F.abs(cell["count"]) == 1)
        & (cell["checks"] == F.xxhash64(cell["digests"])),
    )
    pending = F.array_distinct(
        F.transform(pure, lambda cell: cell["digests"] * cell["count"])
    )
    return F.struct(
        table.alias("table"),
        decoded.alias("found"),
        pending.alias("loose"),
        F.lit(False).alias("done"),
    )


def _init_peel_state(table: Column) -> Column:
    return _build_peel_state(table, F.array().cast("array<bigint>"))


def _peel(start: Column, signed: Column | None) -> Column:
    """Decode by peeling pure cells. If decoding stalls and ``signed`` is given, rebuild a larger table and retry."""

    def make_transition(table: Column, updates: Column, decoded: Column) -> Column:
        return F.struct(
            table.alias("table"), updates.alias("entering"), decoded.alias("found")
        )

    def apply_transition(transition: Column) -> Column:
        return let(
            _apply_signed_digests(transition["table"], transition["entering"]),
            lambda table: _build_peel_state(table, transition["found"]),
        )

    def step(state: Column, _: Column) -> Column:
        is_stalled = F.size(state["loose"]) == 0
        transition = make_transition(
            state["table"],
            _negate_digests(state["loose"]),
            F.concat(state["found"], state["loose"]),
        )
        if signed is not None:
            retry_table = _empty_table(_estimate_retry_cells(state["table"]))
            transition = F.when(
                is_stalled, make_transition(retry_table, signed, state["loose"])
            ).otherwise(transition)
            is_stalled &= _is_fully_decoded(state)
        final_state = state.withField("done", F.lit(True))
        return (
            F.when(state["done"], state)
            .when(is_stalled, final_state)
            .otherwise(let(transition, apply_transition))
        )

    max_steps = _EXTRA_PEEL_STEPS + _STEPS_PER_DIGEST * F.size(
        start["table"] if signed is None else signed
    )
    return F.aggregate(F.sequence(F.lit(1), max_steps), start, step)


def _estimate_retry_cells(residual: Column) -> Column:
    """Return the current cell count times the growth factor, or more if the counts imply a larger difference."""
    total_count = F.aggregate(
        residual, F.lit(0), lambda acc, cell: acc + F.abs(cell["count"]).cast("int")
    )
    return F.greatest(
        F.size(residual) * _GROWTH_FACTOR, total_count - total_count % _N_SUBTABLES
    )


def _report(state: Column, base_table: Column) -> Column:
    removed = F.filter(state["found"], lambda digest: digest > 0)
    added = _negate_digests(F.filter(state["found"], lambda digest: digest < 0))
    n_base = (
        F.aggregate(
            base_table, F.lit(0).cast("long"), lambda acc, cell: acc + cell["count"]
        )
        / _N_SUBTABLES
    )
    jaccard = F.try_divide(n_base - F.size(removed), n_base + F.size(added))
    return F.struct(
        F.sort_array(removed).alias("removed"),
        F.sort_array(added).alias("added"),
        F.when(F.size(state["found"]) == 0, 1.0).otherwise(jaccard).alias("likeness"),
    )


def _is_empty_cell(cell: Column) -> Column:
    return (cell["checks"] == 0) & (cell["digests"] == 0) & (cell["count"] == 0)


def _is_fully_decoded(state: Column) -> Column:
    return F.forall(state["table"], _is_empty_cell)


def _serialize_table(table: Column) -> Column:
    """Serialize a table as comma-separated cells of three colon-separated hex values. Empty cells are left blank."""

    def serialize_cell(cell: Column) -> Column:
        fields = F.concat_ws(
            ":", *(F.hex(cell[name]) for name in ("count", "digests", "checks"))
        )
        return F.when(_is_empty_cell(cell), "").otherwise(fields)

    return F.array_join(F.transform(table, serialize_cell), ",")


def _deserialize_table(fingerprint: Column) -> Column:
    def deserialize_cell(encoded: Column) -> Column:
        count, digests, checksums = (
            F.conv(F.split_part(encoded, F.lit(":"), F.lit(i)), 16, -10)
            for i in (1, 2, 3)
        )
        cell = _update_cell(
            F.expr(_EMPTY_CELL),
            count.cast("long"),
            digests.cast("long"),
            checksums.cast("long"),
        )
        return F.when(encoded == "", F.expr(_EMPTY_CELL)).otherwise(cell)

    return F.transform(F.split(fingerprint, ","), deserialize_cell)
