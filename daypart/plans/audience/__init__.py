"""Audience analytics: gamer activity, profiles, locations and play sessions."""
