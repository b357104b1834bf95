"""Cluster vectors by direction into cones, whose axis and angle bound the dot product with any member."""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from manchete.operators import blocks
from manchete.sources.scratch import scratch_broadcast

# Catch-all cone for vectors that are not close to any axis. It covers all directions.
NO_CONE = -1
# Margin added to angles to cover the precision loss of arccos for angles near 0.
ANGLE_MARGIN = 1e-6

_CONE_ANGLE = math.radians(30)
_MAX_CANDIDATE_AXES = 1024
_MIN_CLUSTER_SIZE = 4
_ROWS_PER_STEP = 2048


def pairwise_angles(matrix: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Return the angle between each row of `matrix` and each row of `axes`."""
    return np.arccos(
        (_normalize_rows(matrix) @ _normalize_rows(axes).T).clip(-1.0, 1.0)
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(
        min=np.finfo(float).tiny
    )


def find_axes(sample: np.ndarray) -> np.ndarray:
    """Return the mean direction of each cluster in a randomly ordered sample. Unclustered vectors yield no axis."""
    normalized = _normalize_rows(sample)
    axes = [sample[:0]]
    is_unassigned = np.ones(len(normalized), bool)
    chunks = np.split(
        normalized, range(_ROWS_PER_STEP, len(normalized), _ROWS_PER_STEP)
    )
    is_near = np.hstack(
        [
            normalized[:_MAX_CANDIDATE_AXES] @ chunk.T >= math.cos(1.5 * _CONE_ANGLE)
            for chunk in chunks
        ]
    )
    for row in np.flatnonzero(is_near.sum(axis=1) >= _MIN_CLUSTER_SIZE):
        if is_unassigned[row]:
            axis = _normalize_rows(
                normalized[is_near[row] & is_unassigned].sum(axis=0, keepdims=True)
            )
            is_member = is_unassigned & (normalized @ axis[0] >= math.cos(_CONE_ANGLE))
            if is_member.sum() >= _MIN_CLUSTER_SIZE:
                axes.append(axis)
                is_unassigned &= ~is_member
    return np.vstack(axes)


def with_cones(df: DataFrame, axes_by_width: Mapping[int, np.ndarray]) -> DataFrame:
    """Add the `cone` of each row's `factors` (an index into the axes of that width) and its `angle` to that axis."""
    axes_bc = scratch_broadcast(
        df.sparkSession,
        {width: axes for width, axes in axes_by_width.items() if len(axes)},
    )

    def assign_cones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(_ROWS_PER_STEP)
        ):
            cone = np.full(len(chunk), NO_CONE)
            angle = np.full(len(chunk), np.pi)
            widths = chunk["factors"].value_lengths().to_numpy()
            for width in axes_bc.value.keys() & set(np.unique(widths).tolist()):
                rows = np.flatnonzero(widths == width)
                axis_angles = pairwise_angles(
                    blocks.to_matrix(chunk["factors"].take(rows), width),
                    axes_bc.value[width],
                )
                is_near = axis_angles.min(axis=1) <= _CONE_ANGLE
                matched_rows = rows[is_near]
                axis_angles = axis_angles[is_near]
                cone[matched_rows], angle[matched_rows] = axis_angles.argmin(
                    axis=1
                ), axis_angles.min(axis=1)
            yield chunk.append_column("cone", pa.array(cone)).append_column(
                "angle", pa.array(angle)
            )

    return df.mapInArrow(
        assign_cones,
        StructType([*df.schema, *StructType.fromDDL("cone long, angle double")]),
    )
