"""Production settings shared by the predefined queries and the corpus pipeline."""

import logging
import os

from spendcast.llm.mixing import MixSettings

SHARDS = 40

_SOURCES_BY_DOMAIN = {
    "web": range(0, 8),
    "news": range(8, 13),
    "books": range(13, 17),
    "science": range(17, 20),
}

MIX = MixSettings(
    domain_of_source={
        f"src{number}": domain
        for domain, numbers in _SOURCES_BY_DOMAIN.items()
        for number in numbers
    },
    domain_weights={"web": 9, "news": 4, "books": 4, "science": 3},
    lang_weights={"en": 10, "de": 4, "fr": 3, "es": 3},
    source_weights={"src0": 4},
    max_epochs=3,
)

_KEY_ENV_VAR = "SPENDCAST_PSEUDONYM_KEY"
_INSECURE_DEFAULT_KEY = "not secret: for trial runs only"


def get_pseudonym_key() -> bytes:
    """Return the key from SPENDCAST_PSEUDONYM_KEY, or an insecure default that lets anyone reverse the pseudonyms."""
    if not os.environ.get(_KEY_ENV_VAR):
        logging.getLogger(__name__).warning(
            "%s is not set, so pseudonyms use the public trial key", _KEY_ENV_VAR
        )
    return (os.environ.get(_KEY_ENV_VAR) or _INSECURE_DEFAULT_KEY).encode()
