"""Preparing text for language-model training: tokens, languages, licences, duplicates and mixes."""
