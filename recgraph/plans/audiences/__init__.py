"""Audience analyses based on share data: migration, overlap and political leaning."""
