"""Profiles: table-specific settings and text templates, defined as configuration rather than code."""

from rowprose.profiles.profile import Profile, load_profile, own_wording

__all__ = ["Profile", "load_profile", "own_wording"]
