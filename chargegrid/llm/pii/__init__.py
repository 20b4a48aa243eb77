"""PII detection and redaction. The ``detector`` uses ``patterns`` and ``features`` and is trained on ``examples``."""
