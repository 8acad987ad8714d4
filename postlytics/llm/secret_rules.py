"""Regex rules for secret detection."""

import hashlib
from typing import NamedTuple


class SecretRule(NamedTuple):
    """A Java regular expression whose leftmost, non-overlapping and non-empty matches are secrets.

    A match is discarded without being retried if its capture ``group`` has fewer than
    ``min_length`` characters. Only texts that contain one of the literal ``markers`` are searched.
    """

    kind: str
    pattern: str
    markers: tuple[str, ...] = ("",)
    group: int = 0
    min_length: int = 1

    def version(self) -> str:
        """Return an id based on a hash of the rule, so that editing the rule triggers a rescan."""
        return (
            f"{self.kind}@{hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:12]}"
        )


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        markers=(":", "="),
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}", ("AKIA",)),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+"
        r"(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
        ("PRIVATE KEY-----",),
    ),
    SecretRule(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+", (".eyJ",)
    ),
    SecretRule("forge_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}", ("_",)),
    SecretRule("chat_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", ("xox",)),
    SecretRule("payment_key", r"\b[sr]k_live_[A-Za-z0-9]{16,}", ("_live_",)),
    SecretRule("url_password", r"(?<=://)[^\s/:@]++:[^\s/@]++(?=@)", ("://",)),
)

RULES = BASE_RULES + FORMAT_RULES
