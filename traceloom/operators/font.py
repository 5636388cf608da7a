"""A 3x5 bitmap font for the labels in rendered Petri nets."""

import numpy as np

GLYPH_HEIGHT = 5
GLYPH_PITCH = 4

# Each sheet holds the glyphs for the characters in its key, separated by one blank column.
_GLYPH_SHEETS = {
    "ABCDEFGHIJKLMNOPQRST": """
.#. ##. .## ##. ### ### .## #.# ### ..# #.# #.. #.# ##. .#. ##. .#. ##. .## ###
#.# #.# #.. #.# #.. #.. #.. #.# .#. ..# #.# #.. ### #.# #.# #.# #.# #.# #.. .#.
### ##. #.. #.# ##. ##. #.# ### .#. ..# ##. #.. ### #.# #.# ##. #.# ##. .#. .#.
#.# #.# #.. #.# #.. #.. #.# #.# .#. #.# #.# #.. #.# #.# #.# #.. ### #.# ..# .#.
#.# ##. .## ##. ### #.. .## #.# ### .#. #.# ### #.# #.# .#. #.. .## #.# ##. .#.
""",
    "UVWXYZ0123456789 -_?": """
#.# #.# #.# #.# #.# ### ### .#. ##. ##. #.# ### .## ### ### ### ... ... ... ##.
#.# #.# #.# #.# #.# ..# #.# ##. ..# ..# #.# #.. #.. ..# #.# #.# ... ... ... ..#
#.# #.# ### .#. .#. .#. #.# .#. .#. .#. ### ##. ### .#. ### ### ... ### ... .#.
#.# #.# ### #.# .#. #.. #.# .#. #.. ..# ..# ..# #.# .#. #.# ..# ... ... ... ...
### .#. #.# #.# .#. ### ### ### ### ##. ..# ##. ### .#. ### ##. ... ... ### .#.
""",
}


def rasterize_text(text: str) -> np.ndarray:
    """Render a line of text as a boolean pixel mask. Unsupported characters render as `?`."""
    return np.hstack(
        [_GLYPHS.get(character.upper(), _GLYPHS["?"]) for character in text]
    )


def _parse_glyph_sheet(characters: str, sheet: str) -> dict[str, np.ndarray]:
    pixels = np.array([list(f"{line} ") for line in sheet.strip().splitlines()]) == "#"
    return dict(zip(characters, np.hsplit(pixels, len(characters))))


_GLYPHS = {
    c: glyph
    for item in _GLYPH_SHEETS.items()
    for c, glyph in _parse_glyph_sheet(*item).items()
}
