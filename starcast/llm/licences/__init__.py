"""Detect licence notices and licence texts in documents."""

from starcast.llm.licences.scan import scan_licences
from starcast.llm.licences.templates import Template, built_in_templates, read_templates

__all__ = ["Template", "built_in_templates", "read_templates", "scan_licences"]
