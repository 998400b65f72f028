"""Operators for preparing language-model training data: filtering, deduplication,
decontamination, archiving, chat formatting and tokenisation."""
