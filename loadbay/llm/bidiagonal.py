"""Singular values and right singular vectors of the small triangular factor from a blockwise QR decomposition.

Householder reflections reduce the matrix to bidiagonal form. The differential qd algorithm with shifts (Fernando
and Parlett, 1994) then computes every singular value to high relative accuracy, since shifts are its only
subtractions. A twisted factorisation (Dhillon and Parlett, 2004) yields the corresponding singular vectors.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(np.float64).eps
_MAX_SWEEPS_PER_VALUE = 1000


def right_singular_vectors(
    matrix: np.ndarray, n_vectors: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a square matrix's singular values, descending, and the top ``n_vectors`` unit right vectors as columns."""
    scale = np.abs(matrix).max() or 1.0
    diagonal, superdiag, basis = bidiagonalise(matrix / scale)
    eigenvalues = dqds(diagonal, superdiag)
    vectors = np.zeros((len(diagonal), min(n_vectors, len(diagonal))))
    for i in range(vectors.shape[1]):
        vectors[:, i] = twisted_vector(
            diagonal, superdiag, eigenvalues[i], vectors[:, :i]
        )
    return scale * np.sqrt(eigenvalues), basis @ vectors


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factorise a square matrix as ``U @ B @ V.T`` (U, V orthogonal). Return B's diagonal and superdiagonal, and V."""
    work = matrix.astype(np.float64)
    basis = np.eye(len(matrix))
    for i in range(len(work) - 1):
        left = _householder_vector(work[i:, i])
        work[i:, i:] -= 2 * np.outer(left, left @ work[i:, i:])
        right = _householder_vector(work[i, i + 1 :])
        for submatrix in (work[i:, i + 1 :], basis[:, i + 1 :]):
            submatrix -= 2 * np.outer(submatrix @ right, right)
    return work.diagonal().copy(), work.diagonal(1).copy(), basis


def dqds(diagonal: np.ndarray, superdiag: np.ndarray) -> np.ndarray:
    """Return the squared singular values of a bidiagonal matrix in descending order."""
    eigenvalues = []
    blocks = [((diagonal**2).tolist(), (superdiag**2).tolist(), 0.0)]
    while blocks:
        q, e, total_shift = blocks.pop()
        if not e:
            eigenvalues.append(total_shift + q[0])
            continue
        for _ in range(_MAX_SWEEPS_PER_VALUE):
            # A zero-shift sweep cannot fail, and its pivots bound the smallest eigenvalue on both sides.
            q, e, pivots = _dqds_sweep(q, e, 0.0, total_shift)
            if 0.0 in e:
                break
            if min(pivots) > 0:
                lower_bound = 1 / sum(1 / pivot for pivot in pivots)
                for shift in (
                    max(0.9 * min(pivots), lower_bound),
                    lower_bound * (1 - 4 * len(q) * _EPS),
                ):
                    if result := _dqds_sweep(q, e, shift, total_shift):
                        q = result[0]
                        e = result[1]
                        total_shift = total_shift + shift
                        break
        else:
            raise ArithmeticError("the singular values did not converge")
        split = e.index(0.0)
        blocks += [
            (q[: split + 1], e[:split], total_shift),
            (q[split + 1 :], e[split + 1 :], total_shift),
        ]
    return np.sort(eigenvalues)[::-1]


def twisted_vector(
    diagonal: np.ndarray,
    superdiag: np.ndarray,
    eigenvalue: float,
    prev_vecs: np.ndarray,
) -> np.ndarray:
    """Return the unit eigenvector of ``B.T @ B`` for ``eigenvalue``, orthogonal to the columns of ``prev_vecs``.

    The shifted matrix is factorised top-down and bottom-up. The best twist index has the smallest twisted pivot,
    and the vector is computed from that index using only products. Repeated eigenvalues would yield the same
    vector, so further twist indices are tried until the component orthogonal to ``prev_vecs`` is large enough.
    """
    size = len(diagonal)
    q = diagonal**2
    e = superdiag**2
    off_diag = diagonal[:-1] * superdiag
    shift = eigenvalue * (1 + 4 * _EPS) + _EPS**4
    forward = np.full(size, -shift)
    backward = np.full(size, q[-1] - shift)
    lower = np.zeros(size - 1)
    upper = np.zeros(size - 1)
    for i, j in zip(range(size - 1), range(size - 2, -1, -1)):
        pivot = q[i] + forward[i] or _EPS * shift
        lower[i], forward[i + 1] = (
            off_diag[i] / pivot,
            e[i] * forward[i] / pivot - shift,
        )
        pivot = e[j] + backward[j + 1] or _EPS * shift
        upper[j], backward[j] = (
            off_diag[j] / pivot,
            q[j] * backward[j + 1] / pivot - shift,
        )
    twisted_pivots = np.abs(forward + backward + shift)

    best_vector, min_error = np.zeros(size), np.inf
    for twist in np.argsort(twisted_pivots):
        vector = np.concatenate(
            [np.cumprod(-lower[:twist][::-1])[::-1], [1.0], np.cumprod(-upper[twist:])]
        )
        initial_norm = np.linalg.norm(vector)
        for _ in range(2):
            vector -= prev_vecs @ (vector @ prev_vecs)
        orthogonal_norm = np.linalg.norm(vector)
        residual = twisted_pivots[twist] + _EPS * shift * initial_norm
        if orthogonal_norm > 0 and residual / orthogonal_norm < min_error:
            best_vector = vector / orthogonal_norm
            min_error = residual / orthogonal_norm
        if orthogonal_norm > initial_norm / 2:
            break
    return best_vector


def _householder_vector(vector: np.ndarray) -> np.ndarray:
    """Return the unit Householder vector that reflects ``vector`` onto the first axis, or zeros if already aligned."""
    if not vector[1:].any():
        return np.zeros(len(vector))
    normal = vector / np.abs(vector).max()
    normal[0] += np.copysign(np.linalg.norm(normal), normal[0])
    return normal / np.linalg.norm(normal)


def _dqds_sweep(
    q: list[float], e: list[float], shift: float, total_shift: float
) -> tuple[list, list, list] | None:
    """Apply one dqds transform and return ``(q, e, pivots)``, or None if the shift exceeds the smallest eigenvalue.

    An off-diagonal entry that is negligible relative to its pivot and the accumulated shift is set to zero,
    which splits the matrix.
    """
    new_q, new_e, pivots = [], [], [q[0] - shift]
    for off_diag, next_q in zip(e, q[1:]):
        pivot = pivots[-1]
        if pivot < 0:
            return None
        is_negligible = off_diag <= _EPS**2 * (pivot + total_shift + _EPS**4)
        updated_q = pivot if is_negligible else pivot + off_diag
        new_q.append(updated_q)
        new_e.append(0.0 if is_negligible else next_q * (off_diag / updated_q))
        pivots.append(
            (next_q if is_negligible else next_q * (pivot / updated_q)) - shift
        )
    return ([*new_q, pivots[-1]], new_e, pivots) if pivots[-1] >= 0 else None
