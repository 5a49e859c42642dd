"""Jobs that version, alias and render prompts."""
