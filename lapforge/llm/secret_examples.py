"""Synthetic labelled examples for training the secret tagger when no real examples are available.

Real secrets must not be stored as training data. Instead, random strings in publicly documented credential formats
are embedded in configuration, code and prose, alongside similar-looking non-secret values (hard negatives). None of
the generated values is a real credential.
"""

import random
import string
from collections.abc import Sequence

Example = tuple[str, list[tuple[int, int]]]

_ALPHANUMERIC = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"
_UPPER = string.ascii_uppercase + string.digits

_SECRET_NAMES = """password passwd pwd passphrase secret token api_key apikey apiKey api-key access_key secret_key
    private_key client_secret clientSecret auth_token access_token accessToken refresh_token session_key signing_key
    db_password credentials auth encryption_key aws_secret_access_key webhook_secret""".split()
_PLAIN_NAMES = """name user username host port path url version timeout region id request_id uuid color title count mode
    level email date encoding type size max_tokens token_count password_length build image locale""".split()
_PLACEHOLDERS = "None null true false none xxx ... *** <your-key> ${VALUE} $VALUE %s {{value}} get() input() 0".split()
_ASSIGNMENTS = [
    '{name} = "{value}"',
    "{name} = '{value}'",
    "{name}={value}",
    "{name}: {value}",
    "{name} = {value}",
]
_ASSIGNMENTS += [
    '"{name}": "{value}",',
    "export {name}={value}",
    "--{name} {value}",
    'connect({name}="{value}")',
]
_SECRET_LINES = [
    "Authorization: Bearer {value}",
    "Authorization: Basic {value}",
    "X-Api-Key: {value}",
    "the password is {value}",
    "my api key is {value}",
    "log in with the token {value}",
]
_CONNECTION_LINES = [
    "postgres://{word}:{value}@db.example.org/{word}",
    "https://{word}:{value}@example.com/{word}",
]
_PLAIN_LINES = [
    "the password is {word}, they said",
    "keep the secret {word}",
    "a token of {word}",
    "the key to {word} is {word}",
    "reset your password {word}",
    "import {word}.{word}",
    "def get_{word}(self, token):",
    "return {word}[0] + 1",
]
_FALLBACK_PROSE = """We walked along the river until the light was gone, and talked about what to do next. Nobody knew.
    Später gingen wir über die Brücke. Après le dîner, chacun est rentré chez soi. Mañana será otro día."""


def make_examples(prose: Sequence[str], count: int, seed: int = 0) -> list[Example]:
    """Generate ``count`` short documents with their secret spans, using words from ``prose`` as filler text."""
    rng = random.Random(seed)
    # Words containing a digit or an assignment operator could be real secrets, so exclude them from the filler.
    words = [
        word
        for text in prose
        for word in text.split()
        if len(word) < 30 and not set(word) & set("0123456789=:")
    ]
    generator = _ExampleGenerator(
        rng, words + _FALLBACK_PROSE.split() * (1 + len(words) // 400)
    )
    return [generator.file() for _ in range(count)]


class _ExampleGenerator:
    def __init__(self, rng: random.Random, words: list[str]):
        self._rng, self._words = rng, words

    def file(self) -> Example:
        """Generate an example with one to three snippets, formatted as config lines or embedded in prose."""
        rng = self._rng
        is_prose = rng.random() < 0.6
        text, spans = "", []
        for _ in range(rng.randint(1, 3)):
            if is_prose and (text or rng.random() < 0.8):
                text += self._prose(rng.randint(2, 24)) + rng.choice("   \n")
            prefix, secret, suffix = (
                self._secret_part()
                if rng.random() < 0.4
                else (self._plain_part(), "", "")
            )
            if secret:
                spans.append((len(text + prefix), len(text + prefix + secret)))
            text += (
                prefix
                + secret
                + suffix
                + (
                    rng.choice([" ", " ", ". ", ", ", "\n", "!! "])
                    if is_prose
                    else "\n"
                )
            )
        return text + (self._prose(rng.randint(0, 8)) if is_prose else ""), spans

    def _secret_part(self) -> tuple[str, str, str]:
        rng, draw = self._rng, self._rng.random()
        if draw < 0.2:
            return "", self._branded_key(), ""
        if draw < 0.25:
            label = rng.choice(["RSA ", "EC ", "OPENSSH ", ""]) + "PRIVATE KEY"
            body = "\n".join(
                self._random(_ALPHANUMERIC + "+/", 64, 64)
                for _ in range(rng.randint(2, 4))
            )
            return f"-----BEGIN {label}-----\n", body, f"\n-----END {label}-----"
        if draw < 0.33:
            template, value = rng.choice(_CONNECTION_LINES), self._password()
        elif draw < 0.48:
            template, value = (
                rng.choice(_SECRET_LINES),
                rng.choice([self._branded_key, self._bare_key, self._password])(),
            )
        else:
            template, value = (
                rng.choice(_ASSIGNMENTS),
                rng.choice([self._branded_key, self._bare_key, self._password])(),
            )
        prefix, suffix = (
            self._fill(part, _SECRET_NAMES) for part in template.split("{value}")
        )
        return prefix, value, suffix

    def _plain_part(self) -> str:
        rng, draw = self._rng, self._rng.random()
        if draw < 0.15:
            return self._fill(rng.choice(_PLAIN_LINES), _PLAIN_NAMES)
        if draw < 0.27:
            return self._fill(rng.choice(_ASSIGNMENTS), _SECRET_NAMES).replace(
                "{value}", rng.choice(_PLACEHOLDERS)
            )
        if draw < 0.55:
            return self._fill(rng.choice(_ASSIGNMENTS), _PLAIN_NAMES).replace(
                "{value}", self._look_alike()
            )
        return self._look_alike()

    def _branded_key(self) -> str:
        rand_str, choice = self._random, self._rng.choice
        return choice(
            [
                choice(["AKIA", "ASIA"]) + rand_str(_UPPER, 16, 16),
                choice(["ghp_", "gho_", "ghs_", "npm_", "hf_"])
                + rand_str(_ALPHANUMERIC, 34, 36),
                choice(["sk_live_", "rk_live_", "sk_test_", "sk-", "glpat-"])
                + rand_str(_ALPHANUMERIC, 20, 48),
                choice(["xoxb-", "xoxp-"])
                + rand_str(string.digits, 11, 13)
                + "-"
                + rand_str(_ALPHANUMERIC, 24, 24),
                "AIza" + rand_str(_ALPHANUMERIC + "_-", 35, 35),
                ".".join(
                    prefix + rand_str(_ALPHANUMERIC + "_-", 20, 60)
                    for prefix in ("eyJ", "eyJ", "")
                ),
            ]
        )

    def _bare_key(self) -> str:
        rand_str = self._random
        base64 = rand_str(_ALPHANUMERIC + "+/", 22, 60) + self._rng.choice(
            ["", "=", "=="]
        )
        return self._rng.choice(
            [
                rand_str(_HEX, 24, 64),
                rand_str(_HEX.upper(), 24, 64),
                rand_str(_ALPHANUMERIC, 16, 48),
                base64,
                self._uuid(),
            ]
        )

    def _password(self) -> str:
        word = self._rng.choice([str.lower, str.capitalize])(
            self._random(string.ascii_lowercase, 4, 10)
        )
        memorable = (
            word + self._random(string.digits, 1, 4) + self._random("!#$*", 0, 1)
        )
        return self._rng.choice([memorable, self._random(_ALPHANUMERIC, 8, 16)])

    def _look_alike(self) -> str:
        """Generate a hard negative: a non-secret value that typically contains digits or symbols."""
        rng, word = self._rng, self._word

        def digits(min_length: int, max_length: int) -> str:
            return self._random(string.digits, min_length, max_length)

        value = rng.choice(
            [
                digits(1, 20),
                ".".join(digits(1, 3) for _ in range(rng.randint(2, 4))),
                f"+{digits(1, 2)} ({digits(3, 3)}) {digits(3, 3)}-{digits(4, 4)}",
                f"{digits(4, 4)}-{digits(2, 2)}-{digits(2, 2)}T{digits(2, 2)}:{digits(2, 2)}:{digits(2, 2)}Z",
                f"{word()}{rng.choice('._')}{digits(0, 3)}@{word()}{digits(0, 1)}.example.{rng.choice(['com', 'org'])}",
                f"https://example.org:{digits(2, 4)}/{word()}/{word()}-{digits(1, 6)}.html?page={digits(1, 2)}",
                f"/usr/{word()}/{word()}_{digits(1, 2)}.txt",
                "".join(word().capitalize() for _ in range(rng.randint(2, 5))),
                word() + digits(0, 3),
                "#" + self._random(_HEX, 6, 6),
                f"commit {self._random(_HEX, 7, 12)}",
                rng.choice(
                    [
                        "UTF-8",
                        "x86_64",
                        "ISO-8859-1",
                        "CC BY-SA 4.0",
                        "sha256",
                        "1920x1080",
                        "v2.1-rc3",
                    ]
                ),
                self._uuid(),
            ]
        )
        return value.upper() if rng.random() < 0.1 else value

    def _fill(self, template: str, names: list[str]) -> str:
        name = self._rng.choice(names)
        template = template.replace(
            "{name}", name.upper() if self._rng.random() < 0.3 else name
        )
        while "{word}" in template:
            template = template.replace("{word}", self._word(), 1)
        return template

    def _prose(self, n_words: int) -> str:
        start = self._rng.randrange(len(self._words))
        return " ".join(self._words[start : start + n_words])

    def _word(self) -> str:
        return (
            "".join(filter(str.isalpha, self._rng.choice(self._words))).lower()
            or "word"
        )

    def _uuid(self) -> str:
        return "-".join(
            self._random(_HEX, length, length) for length in (8, 4, 4, 4, 12)
        )

    def _random(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self._rng.choices(alphabet, k=self._rng.randint(min_length, max_length))
        )
