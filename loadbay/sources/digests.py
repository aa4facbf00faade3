"""Resumable SHA-256 hashing, with state that can be passed between tasks.

``hashlib`` cannot serialize intermediate hash state, so this module calls the underlying OpenSSL library directly.
Its ``SHA256_CTX`` is a plain struct without pointers and can be copied as bytes.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable
from importlib.util import find_spec

from loadbay.runtime import register_module_by_value

register_module_by_value(__name__)

_STATE_BYTES = 112
_DIGEST_BYTES = 32


def can_resume() -> bool:
    """Return whether this Python build exposes OpenSSL's functions. Statically linked builds may not."""
    try:
        return hasattr(_load_openssl(), "SHA256_Init")
    except (AttributeError, OSError):
        return False


def resume_sha256(state: bytes | None, chunks: Iterable[bytes]) -> tuple[bytes, str]:
    """Hash the chunks and return the updated state and cumulative hex digest. A state of None starts a new hash."""
    openssl = _load_openssl()
    context = ctypes.create_string_buffer(state or b"", _STATE_BYTES)
    if state is None:
        openssl.SHA256_Init(context)
    for chunk in chunks:
        openssl.SHA256_Update(context, chunk, ctypes.c_size_t(len(chunk)))
    state = context.raw
    digest = ctypes.create_string_buffer(_DIGEST_BYTES)
    openssl.SHA256_Final(digest, context)
    return state, digest.raw.hex()


def _load_openssl() -> ctypes.CDLL:
    return ctypes.CDLL(find_spec("_hashlib").origin)
