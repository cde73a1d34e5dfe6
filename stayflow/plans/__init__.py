"""Jobs: each reads an export folder and returns the DataFrame of one report or step."""
