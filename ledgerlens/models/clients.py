"""Chat-model clients that answer one extraction request.

A client has ``model`` and ``complete(feature, system_text, user_text) -> str``;
a failed call raises.  Clients are built once per partition on the workers
from a picklable factory.

* :class:`RuleClient` -- offline: regular-expression rules that answer in the
  reply format the prompts ask for (``"<target> analysis"``, ``"<target>
  value"``).  It checks data flow, not extraction quality.
* :class:`ChatCompletionsClient` -- an OpenAI-compatible chat-completions
  endpoint, imported only when first used on a worker.
"""

from __future__ import annotations

import json
import os
import re

# Value patterns of the offline client per target; {year} is the requested year.
RULES = {
    "REVENUE": r"(?:total revenues?|net revenues?|total net sales|net sales)\b[^\n]*?\b{year}\b\D*?(\$?[0-9][0-9,.]*(?: (?:thousand|million|billion))?)",
    "LOSS": r"net loss\b[^\n]*?(\(?\$?[0-9][0-9,.]*(?: (?:thousand|million|billion))?\)?)[^\n]*?\b{year}\b",
    "INDUSTRY": r"(?:compete in the|competition in the|line of business is|customers depend on the) ([a-z][a-z ]*?)(?: industry| and related| for)",
}
YEAR_IN_PROMPT = re.compile(r"fiscal (\d{4})")


class RuleClient:
    model = "offline-rules"

    def complete(self, feature: str, system_text: str, user_text: str) -> str:
        year_match = YEAR_IN_PROMPT.search(system_text or "") or YEAR_IN_PROMPT.search(user_text or "")
        year = year_match.group(1) if year_match else r"\d{4}"
        content = (user_text or "").split("\n\n", 1)[-1]
        pattern = RULES.get(feature.upper())
        value = "Not found"
        if pattern:
            m = re.search(pattern.replace("{year}", year), content, flags=re.IGNORECASE)
            if m:
                value = m.group(1).strip()
        key = feature.lower()
        analysis = f"Found {key} in the passage." if value != "Not found" else f"No {key} information found"
        return json.dumps({f"{key} analysis": analysis, f"{key} value": value})


class ChatCompletionsClient:
    def __init__(
        self,
        model: str = "gpt-5",
        max_completion_tokens: int = 3000,
        reasoning_effort: str = "medium",
        api_key_env: str = "OPENAI_API_KEY",
        base_url: str | None = None,
    ):
        self.model = model
        self.max_completion_tokens = max_completion_tokens
        self.reasoning_effort = reasoning_effort
        self.api_key_env = api_key_env
        self.base_url = base_url
        self._client = None

    def complete(self, feature: str, system_text: str, user_text: str) -> str:
        if self._client is None:
            import openai

            self._client = openai.OpenAI(api_key=os.environ.get(self.api_key_env), base_url=self.base_url)
        response = self._client.chat.completions.create(
            model=self.model,
            messages=[{"role": "system", "content": system_text}, {"role": "user", "content": user_text}],
            max_completion_tokens=self.max_completion_tokens,
            reasoning_effort=self.reasoning_effort,
        )
        return response.choices[0].message.content
