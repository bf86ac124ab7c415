from wedgework.cli import main

raise SystemExit(main())
