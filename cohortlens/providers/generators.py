"""Text-generation providers: an HTTP client for hosted models and an offline stub."""

import hashlib
import inspect
import json
import os
import re
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal

from pyspark import cloudpickle

from cohortlens.clinical import LAB_THRESHOLDS, LAB_NAMES, RISK_THRESHOLD


@dataclass(frozen=True)
class GenerationSettings:
    """Generation parameters passed to a provider along with the prompt."""

    answer_type: Literal["boolean", "probability", "text"]
    temperature: float
    max_output_tokens: int | None = None


# Returns the response to one prompt, as text or as a Python value, and raises if the call fails. It is called
# concurrently from multiple threads on the executors, so it must be picklable and thread-safe.
Provider = Callable[[str, GenerationSettings], object]

_FORMAT_INSTRUCTIONS = {
    "boolean": "Reply with the single word true or false.",
    "probability": "Reply with one number between 0 and 1 and nothing else.",
    "text": "Reply in plain text.",
}


def get_provider_name(provider: Provider) -> str:
    """Return the name that a provider's responses are stored under, so they are never attributed to another provider.

    Uses the ``name`` attribute, or the qualified name of a top-level function. Any other provider is identified by a
    hash of its code and state; give it a ``name`` if a run must be resumable after either changes.
    """
    if name := getattr(provider, "name", None):
        return name
    if inspect.isfunction(provider) and "<" not in provider.__qualname__:
        return f"{provider.__module__}.{provider.__qualname__}"
    return f"unnamed-{hashlib.sha256(cloudpickle.dumps(provider)).hexdigest()[:32]}"


@dataclass(frozen=True)
class HostedProvider:
    """Calls an HTTP endpoint that implements the common chat completions API.

    Prompts contain patient notes and are sent to ``url`` in full. ``token_variable`` names an environment variable
    on the executors that holds a bearer token, which keeps the token out of query plans and logs.
    """

    url: str
    model: str
    token_variable: str | None = None
    timeout_seconds: float = 60.0

    @property
    def name(self) -> str:
        """The model name plus a hash of the URL, since the URL itself may contain an API key."""
        return f"{self.model}-{hashlib.sha256(self.url.encode()).hexdigest()[:12]}"

    def __call__(self, prompt: str, settings: GenerationSettings) -> str:
        body = {
            "model": self.model,
            "temperature": settings.temperature,
            "messages": [
                {
                    "role": "system",
                    "content": _FORMAT_INSTRUCTIONS[settings.answer_type],
                },
                {"role": "user", "content": prompt},
            ],
        }
        if settings.max_output_tokens is not None:
            body["max_tokens"] = settings.max_output_tokens
        request = urllib.request.Request(
            self.url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        if self.token_variable is not None:
            request.add_unredirected_header(
                "Authorization", f"Bearer {os.environ[self.token_variable]}"
            )
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]


def offline_provider(prompt: str, settings: GenerationSettings) -> object:
    """Generate a deterministic response by counting warning signs in the prompt. For dry runs; no clinical value."""
    note, _, labs = prompt.partition("Notes: ")[2].rpartition(" Labs: ")
    warning_signs = sorted(
        {
            f"note says {word}"
            for word in re.findall(r"\b(?:icu|sepsis|severe)\b", note.lower())
        }
    )
    for lab, threshold in LAB_THRESHOLDS.items():
        lab_match = re.search(rf"{LAB_NAMES[lab]}=([0-9]+(?:\.[0-9]+)?)(?:, |$)", labs)
        if lab_match and float(lab_match[1]) > threshold:
            warning_signs.append(f"{LAB_NAMES[lab]} above {threshold:g}")

    risk = len(warning_signs) / (len(warning_signs) + 2)
    if settings.answer_type == "boolean":
        return risk >= RISK_THRESHOLD
    if settings.answer_type == "probability":
        return risk
    next_step = "clinical review" if risk >= RISK_THRESHOLD else "routine follow-up"
    summary = f"Rule-based stand-in. Warning signs: {'; '.join(warning_signs) or 'none'}. Next step: {next_step}."
    return " ".join(summary.split()[: settings.max_output_tokens])
