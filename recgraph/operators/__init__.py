"""Generic DataFrame operators, parameterised by column name and free of video-specific logic."""
