"""Jobs that prepare text for language-model training: filtering, de-duplication, mixing, encoding."""
